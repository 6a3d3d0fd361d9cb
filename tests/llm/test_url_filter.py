"""Tests for URL filtering with rules and boosted trees. All URLs here are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentry.llm import jobs
from segmentry.llm.boosting import BoostedTrees
from segmentry.llm.url_filter import (
    UrlModel,
    evaluate_on_unseen_hosts,
    classify_urls,
    label_by_keywords,
    extract_lexical_features,
)
from tests.llm.corpora import generate_text
from tests.support import assert_rows_equal, collect_column, get_physical_plan

LONG_PATH = "/en/" + "a1" * 50_000

# Each entry is (URL, host, path, matching rule, rule verdict).
MATCHED_URLS = [
    (
        "https://Shop.EXAMPLE.com/en/X?q=/",
        "shop.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/#://x", "example.com", "/EN/", "com/", "allow"),
    (
        f"x://example.com{LONG_PATH}",
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    ("://net/fr/\n1", "net", "/fr/\n1", "net/fr/", "block"),
    ("://net/fr/\n1", "net", "/fr/\n1", "net/fr/", "block"),
]
UNMATCHED_URLS = [
    ("http://example.com?/en/", "example.com", ""),
    ("http://É.net:80/es/", "É.net:80", "/es/"),
    ("http://planet/es/", "planet", "/es/"),
    ("example.com/en/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def made_up_url(seed):
    """Return a synthetic URL and its spam label. Spam URLs follow one of three patterns."""
    rng = random.Random(seed)
    host = generate_text(seed, 1)
    path = generate_text(seed + 1, 2).replace(" ", "/")
    return rng.choice(
        [
            (f"https://{host}.org/{path}", False),
            (f"https://www.{host}.com/{path}.html?page={rng.randrange(9)}", False),
            (f"https://{host}.com/{rng.randrange(2000, 2030)}/{path}", False),
            (f"https://{host}.top/{path}", True),
            (f"https://{rng.getrandbits(64):x}.com/{path}", True),
            (f"https://{host}.org/{path}?a=x&b=y&c=z&d={host}", True),
        ]
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(table):
    pages_df = table("url string", [url for url, *_ in MATCHED_URLS + UNMATCHED_URLS])
    pages_df = pages_df.withColumns(
        dict.fromkeys(["HOST", "verdict", "entropy", "suffix"], F.lit(7))
    )
    model = UrlModel.fit(label_by_keywords(pages_df, ["net"]))
    rows = sorted(classify_urls(pages_df, model, jobs.URL_RULES).collect())
    matched = rows[: len(MATCHED_URLS)]
    unmatched = rows[len(MATCHED_URLS) :]
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in matched] == MATCHED_URLS
    assert [
        (r.url, r.host, r.path) for r in unmatched if r.rule is None
    ] == UNMATCHED_URLS
    assert all(
        r.verdict == ("block" if r.block_score > 0.5 else "allow") for r in unmatched
    )
    assert all(r.entropy == r.suffix == 7 for r in rows)


def test_keyword_labelling_matches_only_whole_words_in_host(table):
    urls = ["http://Top-CASINO7.com/", "http://alphabet.com/casino", "casino", None]
    labelled_df = label_by_keywords(table("url string", urls), jobs.BLOCKLIST_WORDS)
    assert_rows_equal(labelled_df, zip(urls, [True, False, None, None], strict=True))


def test_multiple_blocklist_words_in_visible_text_label_url_blocked(table):
    pages = [
        "<p>Casino, <b>poker</b> and SLOTS</p>",
        "<a id='casino poker'>bet bet bet</a>",
        None,
    ]
    pages_df = table(
        "url string, html string",
        [(f"http://site{i}/", p) for i, p in enumerate(pages)],
    )
    assert collect_column(
        label_by_keywords(pages_df, jobs.BLOCKLIST_WORDS), "blocked", "url"
    ) == [1, 0, 0]


def test_duplicate_urls_do_not_skew_training_sample(table):
    labelled_df = table("url string, blocked boolean", map(made_up_url, range(1000)))
    duplicates_df = labelled_df.limit(1).withColumn(
        "id", F.expr("explode(sequence(1, 100000))")
    )
    model_with_duplicates = UrlModel.fit(
        labelled_df.union(duplicates_df), max_urls=1001
    )
    assert model_with_duplicates.trees == UrlModel.fit(labelled_df, max_urls=1001).trees


def test_evaluation_on_unseen_hosts_detects_overfitting(table):
    separable_df = table("url string, blocked boolean", map(made_up_url, range(2000)))
    metrics = evaluate_on_unseen_hosts(separable_df, folds=2).first()
    assert min(metrics.precision, metrics.recall) > 0.95

    urls = [
        (f"http://{'x' * n}.org/{path}", n % 2 == 0)
        for n in range(1, 41)
        for path in "abcdef"
    ]
    metrics = evaluate_on_unseen_hosts(
        table("url string, blocked boolean", urls), folds=2
    ).first()
    assert (metrics.n_urls, metrics.n_blocked) == (240, 120) and metrics.precision < 0.6


def test_model_learns_keywords_not_hyphens_from_sample_pages(spark, sample_dir, table):
    labelled_df = label_by_keywords(
        jobs.load(spark, sample_dir, "pages"), jobs.BLOCKLIST_WORDS
    )
    hosts = ["red-cross", "casino", "porn"]
    urls_df = table(
        "url string", [f"https://{host}.example.org/en/1" for host in hosts]
    )
    classified_df = classify_urls(
        urls_df, UrlModel.fit(labelled_df, jobs.BLOCKLIST_WORDS)
    )
    assert collect_column(classified_df, "verdict") == ["allow", "block", "block"]


def reference_verdict(url, is_blocked):
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    host = host.lower()
    matching_rules = [
        (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
        for rule in jobs.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, default=(0, None, "block" if is_blocked else "allow"))[1:],
    )


def test_job_prioritises_rules_over_supplied_labels(spark, sample_dir):
    pages_df = jobs.load(spark, sample_dir, "pages").withColumn(
        "blocked", F.expr("url LIKE '%?%'")
    )
    expected = [
        (page.page_id, *reference_verdict(page.url, page.blocked))
        for page in pages_df.collect()
    ]
    assert_rows_equal(
        jobs.url_verdicts(spark, sample_dir, pages_df).drop("block_score"), expected
    )


def test_lexical_features_match_hand_computed_values(table):
    url = "http://my-2nd.site.info/a//b.html?x=1&y&&z=3#f&g"
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    expected = (url, *map(float, [48, 16, 3, 1, 6, 2, 3 / 48, entropy, 3, 4, 4]))
    assert_rows_equal(
        extract_lexical_features(table("url string", [url, None])),
        [expected, ("", *[0.0] * 11)],
    )


@pytest.mark.usefixtures("any_size")
def test_model_trained_on_bounded_sample_is_accurate_on_held_out_urls(table):
    labelled_df = table("url string, blocked boolean", map(made_up_url, range(3000)))
    model = UrlModel.fit(labelled_df.where("id >= 500"), max_urls=1000)
    predictions = classify_urls(labelled_df.where("id < 500"), model).collect()
    assert (
        np.mean([row.blocked == (row.verdict == "block") for row in predictions]) > 0.97
    )


def test_boosted_trees_learn_xor(table):
    points = np.random.default_rng(0).integers(10, size=(400, 2)).astype(float)
    labels = (points[:, 0] > 2) ^ (points[:, 1] > 6)
    trees = BoostedTrees.fit(
        ["x", "y"], points, labels.astype(float), trees=15, depth=2
    )
    scored_df = table("x double, y double", map(tuple, points)).withColumn(
        "p", trees.probability()
    )
    assert [p > 0.5 for p in collect_column(scored_df, "p")] == labels.tolist()


def test_classifies_all_sample_pages_without_python_udfs_or_shuffle(spark, sample_dir):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|hashpartitioning", get_physical_plan(verdicts_df)
    )
    rows = verdicts_df.collect()
    assert len(rows) == jobs.load(spark, sample_dir, "pages").count()
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_model_trained_without_labels_allows_all_urls(table):
    model = UrlModel.fit(
        table("url string, blocked boolean", [("http://a.org/", None)])
    )
    assert collect_column(
        classify_urls(table("url string", ["http://b/"]), model), "verdict"
    ) == ["allow"]
    assert classify_urls(table("url string", []), model, jobs.URL_RULES).collect() == []
