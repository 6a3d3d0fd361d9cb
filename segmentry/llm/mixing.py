"""Mix sources to target weights by sampling whole documents to fit each source's token budget.

Documents are counted by source and exact length. A single task processes each source's histogram,
whose row count is bounded by the token length of its longest document, and computes how many
documents of each length are needed to meet the target. A range-partitioned sort in seeded random
order then samples that many documents of each length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.knapsack import fit_budget
from segmentry.llm.rows import AliasedFrame, replicate_rows
from segmentry.llm.texts import TextLengthFn, word_count
from segmentry.operators.joins import join_inner
from segmentry.operators.ordering import add_row_numbers
from segmentry.scratch import materialize, stage

_QUOTA_SCHEMA = """
    source_key string, size bigint, source_size bigint, target double, passes bigint, extra bigint
"""


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle`` (code point order, null last)."""
    sources = docs.select("source").distinct()
    numbered = add_row_numbers(sources, [F.asc_nulls_last("source")], "place")
    weight_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.get(F.lit([*map(float, cycle)]), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_passes: int = 3,
    length_fn: TextLengthFn = word_count,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``budget`` tokens (default: the corpus total) are allocated to sources in proportion to the
    (``source``, ``weight``) rows in ``weights``. Each target is capped at ``max_passes`` times the
    source size, and the excess is redistributed to the other sources. A source contributes full
    passes followed by a sample without replacement. It deviates from its target by at most half
    its longest document, and usually by less than one token.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``
    (tokens across all copies), ``copies``, ``source`` and ``row_key``. The result depends on the
    seed, but not on row order or partitioning. Null is treated as a separate source, and sources
    without a positive weight contribute nothing. Null and empty texts have size 0 and are included
    only in full passes. Duplicate rows are sampled individually, long texts are never truncated,
    and empty input yields empty output.
    """
    aliased = AliasedFrame(docs)
    doc_sizes = stage(
        aliased.rows.select(
            aliased["doc_id"].alias("doc_id"),
            aliased["source"].alias("source"),
            length_fn(aliased["text"]).alias("size"),
            aliased.row_key().alias("row_key"),
        )
    ).withColumn("source_key", _source_key())
    histogram = stage(doc_sizes.groupBy("source_key", "size").count())
    targets = _compute_token_targets(histogram, weights, budget, max_passes)
    by_source = histogram.join(targets, "source_key").groupBy("source_key")
    quotas = stage(
        by_source.applyInArrow(
            lambda rows: _compute_source_quotas(rows, seed), _QUOTA_SCHEMA
        )
    )

    stratum_keys = ["source_key", "size"]
    ranked = add_row_numbers(
        doc_sizes,
        [F.xxhash64(F.lit(seed), "row_key"), "row_key"],
        "place",
        stratum_keys,
    )
    with_copies = join_inner(ranked, quotas, stratum_keys).withColumn(
        "copies", F.expr("passes + int(place <= extra)")
    )
    sampled_tokens = F.expr("size * copies AS taken")
    return with_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_tokens,
        "copies",
        "source",
        "row_key",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from ``plan_mix``."""
    return replicate_rows(docs, plan_mix(docs, weights, **options), F.col("copies"))


def _source_key() -> Column:
    """Return a non-null join key derived from ``source``."""
    return F.expr("coalesce(concat('=', string(source)), '')")


def _compute_token_targets(
    histogram: DataFrame, weights: DataFrame, budget: int | None, max_passes: int
) -> DataFrame:
    """Allocate tokens by weighted water-filling until the budget is spent or all sources are capped."""
    source_sizes = histogram.groupBy("source_key").agg(
        F.expr("sum(size * count) AS source_size")
    )
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.sum("weight").alias("weight")
    )
    weight = F.expr("greatest(double(weight), 0D)")
    sources = materialize(
        source_sizes.join(source_weights, "source_key", "left").withColumn(
            "weight", weight
        )
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0

    token_cap = max_passes * F.col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = token_cap <= tokens_per_weight * F.col("weight")
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, token_cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_ratio := (budget - capped_tokens) / uncapped_weight)
            <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(token_cap, tokens_per_weight * F.col("weight"))
            )
        tokens_per_weight = next_ratio


def _compute_source_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    """Compute the full ``passes`` and ``extra`` documents per size that meet a source's target."""
    histogram = histogram.sort_by("size")
    source = histogram.slice(0, 1).to_pylist()[0]
    passes, remainder = divmod(round(source["target"]), max(source["source_size"], 1))
    sizes = histogram["size"].to_numpy()
    counts = histogram["count"].to_numpy()
    rng = np.random.default_rng([seed, *source["source_key"].encode()])
    extra = np.zeros_like(counts)
    extra[sizes > 0] = fit_budget(sizes[sizes > 0], counts[sizes > 0], remainder, rng)
    passthrough_columns = {
        name: histogram[name]
        for name in ("source_key", "size", "source_size", "target")
    }
    return pa.table(
        {**passthrough_columns, "passes": np.full_like(counts, passes), "extra": extra}
    )
