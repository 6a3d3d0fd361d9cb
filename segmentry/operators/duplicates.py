"""Union DataFrames, deduplicate by key and find duplicate rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.sql_text import as_column, quote
from segmentry.session import get_shuffle_partitions

# Copies of a row are generated in chunks of this size, which are distributed across tasks.
COPIES_PER_PORTION = 100_000


def union_all(dfs: Sequence[DataFrame], number_column: str | None = None) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null.

    ``number_column`` holds the 1-based index of each row's source DataFrame.
    """
    if number_column:
        dfs = [
            df.withColumn(number_column, F.lit(i)) for i, df in enumerate(dfs, start=1)
        ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column,
    last: bool = False,
) -> DataFrame:
    """Return the full first or last row per key, plus any ``aggregates`` over all the key's rows.

    Rows are sorted by ``order_by``, nulls first, with the remaining columns as tie-breakers, so the
    result never depends on physical row order. Partial aggregation reduces each key to one row per
    task before the shuffle.
    """
    sort_cols = [
        *order_by,
        *[c for c in df.columns if c not in keys and c not in order_by],
    ]
    row_agg = F.expr(
        f"{'max' if last else 'min'}(struct({', '.join(map(quote, sort_cols))})) AS _row"
    )
    deduped_df = df.groupBy(*map(quote, keys)).agg(row_agg, *aggregates)
    agg_cols = deduped_df.columns[len(keys) + 1 :]
    row_cols = [quote(c) if c in keys else f"_row.{quote(c)}" for c in df.columns]
    return deduped_df.selectExpr(*row_cols, *map(quote, agg_cols))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return all but one row from each set of exact duplicates, using null-safe equality."""
    columns = list(map(quote, df.columns))
    dup_counts = (
        df.groupBy(*columns)
        .agg(F.expr("count(*) - 1 AS _surplus"))
        .filter("_surplus > 0")
    )
    return _replicate_in_chunks(dup_counts, "_surplus", "_copy").select(*columns)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Only rows with very large counts are shuffled, to spread their replication across tasks.
    """
    is_small = F.expr(f"{quote(count_col)} <= {COPIES_PER_PORTION}")
    indices = F.expr(f"explode(sequence(0L, {quote(count_col)} - 1))")
    small_df = df.filter(is_small & (as_column(count_col) > 0)).withColumn(
        index_col, indices
    )
    return small_df.unionByName(
        _replicate_in_chunks(df.filter(~is_small), count_col, index_col)
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if any key is duplicated, reporting one example."""
    dup_counts = (
        df.groupBy(*map(quote, keys))
        .agg(F.expr("count(*) AS _rows"))
        .filter("_rows > 1")
    )
    if example := dup_counts.first():
        key = {name: example[name] for name in keys}
        raise ValueError(f"The key {key} comes {example['_rows']} times")


def _replicate_in_chunks(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    chunk_starts = (
        f"explode(sequence(0L, {quote(count_col)} - 1, {COPIES_PER_PORTION}))"
    )
    indices = f"explode(sequence(_start, least({quote(count_col)}, _start + {COPIES_PER_PORTION}) - 1))"
    chunks_df = df.withColumn("_start", F.expr(chunk_starts))
    num_partitions = get_shuffle_partitions(df.sparkSession)
    repartitioned_df = chunks_df.repartition(
        num_partitions, *map(quote, chunks_df.columns)
    )
    return repartitioned_df.withColumn(index_col, F.expr(indices)).drop("_start")
