"""Filter URLs with allow/block rules, falling back to boosted trees on lexical features.

Parsing, rules, features and trees are all SQL expressions, so inference needs no Python UDFs.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.boosting import BoostedTrees
from segmentry.llm.rows import AliasedFrame
from segmentry.operators.duplicates import union_all
from segmentry.operators.joins import join_lookups
from segmentry.scratch import stage

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SUFFIX = "substring_index(host, '.', -1)"

# Model features derived from the url, host and path columns.
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_labels": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "first_label_length": "length(substring_index(host, '.', 1))",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": """
        aggregate(
            transform(
                array_remove(array_distinct(split(url, '')), ''),
                letter -> 1 - length(replace(url, letter)) / length(url)
            ),
            0D,
            (total, share) -> total - coalesce(share * log2(share), 0)
        )
    """,
    "n_parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
    "suffix_length": f"length({_SUFFIX})",
    "extension_length": "length(regexp_extract(path, '[.]([^./]*)$'))",
}
FEATURES = [
    "host_words",
    "path_words",
    *_LEXICAL_FEATURES,
    "suffix_share",
    "suffix_block_rate",
]

# Prior weight, in URLs, for smoothing each suffix's block rate toward the global rate.
_SMOOTHING_PSEUDOCOUNT = 20


class Rule(NamedTuple):
    """Matches a lowercase host and all its subdomains, for paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A boosted-tree URL classifier, with the suffix statistics and keywords its features use."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float
    words: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        keywords: Sequence[str] = (),
        max_urls: int = 50_000,
        trees: int = 40,
        depth: int = 4,
    ) -> "UrlModel":
        """Train on rows with a ``url`` and a boolean ``blocked`` label, skipping null labels.

        URLs are deduplicated and their labels averaged. Suffix statistics use every URL, while the
        trees are fitted on a hash-based sample of at most ``max_urls``. Features also include the
        number of suspicious ``keywords`` in the host and in the path. With no labelled rows, the
        model scores every URL 0.5.
        """
        deduplicated = labelled_df.groupBy("url").agg(
            F.expr("avg(double(blocked)) AS blocked")
        )
        parsed = stage(
            _with_host_and_path(deduplicated.dropna(subset="blocked"), F.col("url"))
        )
        n_urls, block_rate = parsed.selectExpr(
            "count(*)", "coalesce(avg(blocked), 0.5D)"
        ).first()
        smoothed_rate = (F.sum("blocked") + _SMOOTHING_PSEUDOCOUNT * block_rate) / (
            F.count("*") + _SMOOTHING_PSEUDOCOUNT
        )
        suffix_stats = stage(
            parsed.groupBy(F.expr(_SUFFIX).alias("suffix")).agg(
                (F.count("*") / n_urls).alias("suffix_share"),
                smoothed_rate.alias("suffix_block_rate"),
            )
        )

        sample_key = F.shiftrightunsigned(F.xxhash64("url"), 11) / 2**53
        features_df = _with_features(
            parsed.filter(sample_key * n_urls < max_urls),
            suffix_stats,
            block_rate,
            keywords,
        )
        train_df = (
            features_df.orderBy(sample_key, "url")
            .limit(max_urls)
            .select(*FEATURES, "blocked")
        )
        train_data = np.array(train_df.collect(), float).reshape(-1, len(FEATURES) + 1)
        ensemble = BoostedTrees.fit(
            FEATURES, train_data[:, :-1], train_data[:, -1], trees, depth
        )
        return cls(ensemble, suffix_stats, block_rate, keywords)


def evaluate_on_unseen_hosts(
    labelled_df: DataFrame, keywords: Sequence[str] = (), folds: int = 4, **fit_kwargs
) -> DataFrame:
    """Cross-validate the ``precision`` and ``recall`` of blocking, with folds grouped by host.

    Hosts are hashed into ``folds``, and each fold is scored by a model trained on the others. The
    single output row also has the label counts ``n_urls`` and ``n_blocked``. A metric is null when
    its denominator is zero.
    """
    labels = labelled_df.select("url", "blocked").dropna(subset="blocked").distinct()
    parsed = stage(_with_host_and_path(labels, F.col("url")))
    fold_col = F.pmod(F.xxhash64("host"), folds)
    predictions = []
    for fold in range(folds):
        model = UrlModel.fit(parsed.filter(fold_col != fold), keywords, **fit_kwargs)
        predictions.append(classify_urls(parsed.filter(fold_col == fold), model))
    true_positives = "count_if(blocked AND verdict = 'block')"
    return union_all(predictions).selectExpr(
        "count(*) AS n_urls",
        "count_if(blocked) AS n_blocked",
        f"try_divide({true_positives}, count_if(verdict = 'block')) AS precision",
        f"try_divide({true_positives}, count_if(blocked)) AS recall",
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row's ``url``.

    The longest matching rule sets the verdict, with ties going to the first listed. If none match,
    a URL is blocked when its model score exceeds ``threshold``. The host runs from the first
    ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs from
    there to the next ``?`` or ``#``.

    A URL that is null or lacks ``://`` gets an empty host and path and is classified by the model.
    URLs are never truncated, duplicate rows get the same result, and empty input produces empty
    output. The five result columns overwrite input columns of the same names.
    """
    aliased = AliasedFrame(pages)
    with_rules_df = _with_rule(_with_host_and_path(aliased.rows, aliased["url"]), rules)
    features_df = _with_features(
        with_rules_df, model.suffixes, model.block_rate, model.words
    )
    scored_df = features_df.withColumn("block_score", model.trees.probability())
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    classified_df = scored_df.withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )
    return aliased.restore(
        classified_df, ["host", "path", "rule", "verdict", "block_score"]
    )


def label_by_keywords(
    pages: DataFrame, keywords: Sequence[str], min_page_matches: int = 3
) -> DataFrame:
    """Generate fallback weak labels: a ``url`` is ``blocked`` if its host contains a keyword.

    If there is an ``html`` column, a URL is also blocked when its page contains at least
    ``min_page_matches`` distinct keywords outside of tags. A URL without a host gets a null label.
    """
    html = F.col("html") if "html" in pages.columns else F.lit("")
    page_text = F.lower(F.regexp_replace(F.coalesce(html, F.lit("")), "<[^<>]*>", " "))
    text_df = pages.select(F.col("url").alias("given"), page_text.alias("shown"))
    parsed = _with_host_and_path(text_df, F.col("given"))
    is_blocked = (_count_keyword_matches("host", keywords) > 0) | (
        _count_keyword_matches("shown", keywords) >= min_page_matches
    )
    return parsed.select("given", F.when(F.col("host") != "", is_blocked)).toDF(
        "url", "blocked"
    )


def extract_lexical_features(pages: DataFrame) -> DataFrame:
    """Return each ``url`` with its lexical features, which require no labels."""
    parsed = _with_host_and_path(pages.select("url"), F.col("url"))
    return parsed.select("url", *_lexical_columns())


def _lexical_columns() -> list[Column]:
    return [
        F.expr(sql).cast("double").alias(name)
        for name, sql in _LEXICAL_FEATURES.items()
    ]


def _with_host_and_path(df: DataFrame, url: Column) -> DataFrame:
    url = F.coalesce(url, F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"url": url, "host": lower_host, "path": path})


def _with_rule(parsed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    dotted_host = F.concat(F.lit("."), "host")
    rule_exprs = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = dotted_host.endswith(f".{host}") & F.col("path").startswith(path)
        rule_exprs.append(F.when(is_match, F.lit([host + path, verdict])))
    longest_match = F.coalesce(*rule_exprs, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def _with_features(
    parsed: DataFrame,
    suffix_stats: DataFrame,
    block_rate: float,
    keywords: Sequence[str],
) -> DataFrame:
    joined = join_lookups(
        parsed.withColumn("suffix", F.expr(_SUFFIX)), [(suffix_stats, ["suffix"])]
    )
    filled = joined.fillna({"suffix_share": 0.0, "suffix_block_rate": block_rate})
    keyword_counts = [
        _count_keyword_matches(F.lower(part), keywords).alias(f"{part}_words")
        for part in ("host", "path")
    ]
    return filled.select("*", *keyword_counts, *_lexical_columns())


def _count_keyword_matches(text: Column | str, keywords: Sequence[str]) -> Column:
    """Count the distinct keywords that occur as whole words (maximal runs of a-z) in a text."""
    keyword_array = F.lit(list(keywords)).cast("array<string>")
    return F.size(F.array_intersect(F.split(text, "[^a-z]+"), keyword_array))
