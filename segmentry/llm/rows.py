"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.operators.duplicates import repeat_rows
from segmentry.operators.joins import join_lookups
from segmentry.scratch import stage, stage_bucketed
from segmentry.session import get_shuffle_partitions


class AliasedFrame:
    """A DataFrame wrapper that aliases columns by position to avoid name collisions."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self._hidden = [f"_input{i}" for i in range(len(df.columns))]
        self.rows = df.toDF(*self._hidden)

    def __getitem__(self, name: str) -> Column:
        """Look up a column of ``rows`` by its original name."""
        return F.col(self._hidden[self._names.index(name)])

    def row_key(self) -> Column:
        """Build a short, non-null key shared only by identical rows: ``doc_id`` and a row hash."""
        values = [F.col(name).cast("string") for name in self._hidden]
        digest = F.xxhash64(*values, *[value.isNull() for value in values])
        return F.concat_ws(":", self["doc_id"], F.hex(digest))

    def restore(self, df: DataFrame, result_cols: Sequence[str] = ()) -> DataFrame:
        """Select the input columns under their original names, followed by ``result_cols``."""
        replaced = {name.lower() for name in result_cols}
        pairs = zip(self._hidden, self._names, strict=True)
        input_cols = [
            F.col(alias).alias(name)
            for alias, name in pairs
            if name.lower() not in replaced
        ]
        return df.select(*input_cols, *result_cols)


def stage_by_partition(df: DataFrame) -> DataFrame:
    """Stage rows with their source partition id (``_sender``) and zero-based ``_rank`` within it.

    Materialising both keeps them stable across planning, redistribution and retries.
    """
    spark = df.sparkSession
    # The low 33 bits of monotonically_increasing_id hold the row number within the partition.
    row_id_cols = {
        "_sender": F.spark_partition_id(),
        "_rank": F.monotonically_increasing_id() % 2**33,
    }
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(4 * get_shuffle_partitions(spark), max_buckets)
    return stage_bucketed(
        df.withColumns(row_id_cols), "_sender", n_buckets, is_grouped=True
    )


def join_partition_plan(staged: DataFrame, plans: DataFrame) -> DataFrame:
    """Join ``plans`` (one row per ``_sender``) to the staged rows, shuffling only the plans."""
    return staged.join(plans.hint("shuffle_hash"), "_sender")


def replicate_rows(docs: DataFrame, decisions: DataFrame, copies: Column) -> DataFrame:
    """Replicate documents according to a narrow ``decisions`` table, shuffling them only once.

    ``decisions`` has a ``row_key`` for each row of ``docs``, and ``copies`` is the number of times
    to emit that row. Identical rows are deduplicated before the shuffle and replicated after it.
    """
    aliased = AliasedFrame(docs)
    copy_counts = stage(
        decisions.groupBy("row_key").agg(F.sum(copies).alias("_copies"))
    )
    distinct = _deduplicate_by_key(
        aliased.rows.withColumn("row_key", aliased.row_key())
    )
    return aliased.restore(
        repeat_rows(distinct.join(copy_counts, "row_key"), "_copies", "_copy")
    )


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``row_key`` marked ``kept`` in ``decisions``.

    Optimised for the case where most rows are kept. Only rejected or duplicate keys are joined, so
    the documents are not shuffled unless there are too many such keys to broadcast.
    """
    aliased = AliasedFrame(docs)
    key_stats = decisions.groupBy("row_key").agg(
        F.expr("any(kept) AS kept"), F.expr("count(*) AS n")
    )
    affected_keys = stage(key_stats.filter("NOT kept OR n > 1").drop("n"))
    keyed = aliased.rows.withColumn("row_key", aliased.row_key())
    joined = join_lookups(keyed, [(affected_keys, ["row_key"])])
    filtered = joined.filter("kept IS NULL")
    if not affected_keys.filter("kept").isEmpty():
        filtered = filtered.union(_deduplicate_by_key(joined.filter("kept")))
    return aliased.restore(filtered)


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        df.withColumn("_occurrence", row_number)
        .filter("_occurrence = 1")
        .drop("_occurrence")
    )
