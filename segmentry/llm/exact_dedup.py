"""Exact deduplication by sorting on content and comparing adjacent rows.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort then makes equal
texts adjacent within each partition, with the row to keep first. Boundaries must be small, so the
partition key uses the text's prefix, its SHA-256 to split texts sharing a prefix, and its id to
split very large duplicate groups. The key only determines row placement: equality is always checked
by comparing the full text byte for byte.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.llm.rows import AliasedFrame
from segmentry.llm.texts import text_bytes
from segmentry.operators.joins import join_lookups
from segmentry.scratch import stage

Normaliser = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

_PREFIX_BYTES = 64
_ID_ORDERS = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser | None = None, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Group documents with identical text, applying ``normalise`` first if provided.

    Returns, per input row: ``doc_id``, ``keep_id`` (the group's smallest or largest id),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    Null text is treated as empty, and texts are always compared in full. Null ids sort last.
    Exactly one row per group is kept, even if rows are identical. Other columns are ignored, and
    empty input produces empty output.
    """
    sorted_df = _range_partition_and_sort(
        AliasedFrame(docs.select("doc_id", "text")), normalise, keep
    )
    rows = _group_adjacent_duplicates(
        sorted_df.select("doc_id", "text_sha256", "_content")
    )
    groups = rows.groupBy("_group").agg(
        F.min_by("doc_id", "_serial").alias("keep_id"), F.count("*").alias("group_size")
    )
    return join_lookups(
        rows, [(stage(groups.filter("group_size > 1")), ["_group"])]
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "_serial = _group AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser | None = None, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    aliased = AliasedFrame(docs)
    sorted_df = _range_partition_and_sort(aliased, normalise, keep)
    rows = _group_adjacent_duplicates(
        sorted_df.select(*aliased.rows.columns, "_content")
    )
    return aliased.restore(rows.filter("_serial = _group"))


def _range_partition_and_sort(
    aliased: AliasedFrame, normalise: Normaliser | None, keep: KeepPolicy
) -> DataFrame:
    if keep not in _ID_ORDERS:
        raise ValueError(f"keep must be one of {', '.join(_ID_ORDERS)}")
    content = text_bytes(normalise(aliased["text"]) if normalise else aliased["text"])
    keyed = aliased.rows.withColumns(
        {
            "_opening": F.substring(content, 1, _PREFIX_BYTES),
            "text_sha256": F.sha2(content, 256),
            "doc_id": aliased["doc_id"],
            "_row_key": aliased.row_key(),
            "_origin": F.spark_partition_id(),
        }
    )
    text_keys = ["_opening", "text_sha256"]
    row_keys = [_ID_ORDERS[keep]("doc_id"), "_row_key"]
    partitioned = keyed.repartitionByRange(*text_keys, *row_keys, "_origin").withColumn(
        "_content", content
    )
    return partitioned.sortWithinPartitions(*text_keys, "_content", *row_keys)


def _group_adjacent_duplicates(sorted_df: DataFrame) -> DataFrame:
    """Add an increasing ``_serial`` and set ``_group`` to the first serial with the same text.

    Runs of duplicates that span partitions are merged by comparing each partition's first and last
    text, so at most one row per partition is broadcast.
    """
    numbered = sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    schema_df = numbered.selectExpr(
        "*", "_serial AS _run", "binary(NULL) AS _border"
    ).drop("_content")
    runs = stage(numbered.mapInArrow(_mark_runs, schema_df.schema))

    boundaries = runs.filter("_border IS NOT NULL")
    first_run = F.min("_run").over(Window.partitionBy("_border"))
    run_to_group = (
        boundaries.select("_run", first_run.alias("_group"))
        .filter("_group < _run")
        .distinct()
    )
    joined = runs.join(F.broadcast(run_to_group), "_run", "left")
    return joined.withColumn("_group", F.coalesce("_group", "_run"))


def _mark_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs of equal texts in a sorted partition, holding two batches in memory at a time."""
    previous_text, run_id = None, 0
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        texts = batch["_content"]
        text_changed = pc.not_equal(texts[1:], texts[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(texts[0].as_py() != previous_text, text_changed)
        run_ids = np.maximum.accumulate(
            np.where(is_run_start, batch["_serial"], run_id)
        )

        boundary_texts = [None] * len(batch)
        if previous_text is None:
            boundary_texts[0] = texts[0].as_py()
        previous_text = texts[-1].as_py()
        run_id = run_ids[-1]
        if next_batch is None:
            boundary_texts[-1] = previous_text
        marked = batch.drop_columns("_content").append_column("_run", pa.array(run_ids))
        yield marked.append_column("_border", pa.array(boundary_texts, texts.type))
