"""Shuffle rows uniformly into shards of exact sizes (Gustedt, 2003), using a single exchange.

The number of rows each input partition sends to each shard is sampled first, from the distribution
of those counts under a uniform permutation. Each partition then permutes its rows and assigns them
to shards by those counts, and each shard permutes the rows it receives. Rows never leave Spark SQL.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.llm.rows import AliasedFrame, stage_by_partition, join_partition_plan
from segmentry.scratch import new_scratch_path
from segmentry.session import get_shuffle_partitions
from segmentry.sources.files import write_json

# The communication matrix is sampled and stored in blocks of whole rows, of about this many cells.
BLOCK_CELLS = 1 << 20


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, following a uniform random permutation.

    Both are numbered consecutively from 0. Shard sizes differ by at most one row, with the larger
    shards first. The result is deterministic for a given seed, input partitioning and row order.
    Assignment ignores column values, so nulls, long texts and duplicates get no special handling.
    If there are fewer rows than shards, the last shards are empty. The two result columns replace
    input columns of the same names.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    aliased = AliasedFrame(df)
    random_key = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    permuted = aliased.rows.withColumn("_draw", random_key).sortWithinPartitions(
        "_draw"
    )
    staged = stage_by_partition(permuted.drop("_draw"))
    with_plan = join_partition_plan(
        staged, _plan_shard_assignment(staged, shards, seed)
    )
    assigned = with_plan.withColumn("shard", _shard_of_rank(shards)).drop("_ends")
    return aliased.restore(_permute_shards(assigned, shards, seed), ["shard", "slot"])


def write_shards(shuffled: DataFrame, output_dir: str) -> None:
    """Write shuffled rows as Parquet to a new directory, partitioned by shard, sorted by slot."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def communication_matrix(
    partition_sizes: np.ndarray, shards: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the record counts sent from each partition (row) to each shard (column), in row blocks.

    Each block of partitions first samples its slots, without replacement, from the remaining shard
    capacity. Those slots are then divided among the block's partitions in the same way.
    """
    base_size, remainder = divmod(int(partition_sizes.sum()), shards)
    capacity = base_size + (np.arange(shards) < remainder)
    block_size = math.ceil(BLOCK_CELLS / shards)
    for block in np.split(
        partition_sizes, range(block_size, len(partition_sizes), block_size)
    ):
        shard_counts = _sample_hypergeometric(capacity, block.sum(), rng)
        capacity = capacity - shard_counts
        yield _sample_matrix_with_margins(block, shard_counts, rng)


def _sample_matrix_with_margins(
    row_sums: np.ndarray, col_sums: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a hypergeometric matrix with the given margins, iterating over its shorter axis."""
    if len(row_sums) > len(col_sums):
        return _sample_matrix_with_margins(col_sums, row_sums, rng).T
    matrix = np.zeros((len(row_sums), len(col_sums)), np.int64)
    for row, row_sum in zip(matrix, row_sums, strict=True):
        row[:] = _sample_hypergeometric(col_sums, row_sum, rng)
        col_sums = col_sums - row
    return matrix


def _sample_hypergeometric(
    pool: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, without NumPy's limit of a billion items.

    Every item is selected with equal probability. An undersized draw is accepted and completed from
    the remaining items, and an oversized one becomes the new pool, so all subsets remain equally
    likely.
    """
    sample = np.zeros_like(pool)
    while n_samples:
        draw = rng.binomial(pool, n_samples / pool.sum())
        if draw.sum() > n_samples:
            pool = draw
        else:
            sample = sample + draw
            pool = pool - draw
            n_samples = n_samples - draw.sum()
    return sample


def _plan_shard_assignment(staged: DataFrame, shards: int, seed: int) -> DataFrame:
    """Compute each shard's exclusive end rank (``_ends``) per source partition (``_sender``)."""
    spark = staged.sparkSession
    partition_sizes = dict(sorted(staged.groupBy("_sender").count().collect()))
    counts = np.array(list(partition_sizes.values()), np.int64)
    partition_ids = iter(partition_sizes)
    matrix_dir = new_scratch_path(spark, "matrix")
    rng = np.random.default_rng(seed)
    for block_idx, block in enumerate(communication_matrix(counts, shards, rng)):
        record = {
            "_sender": [next(partition_ids) for _ in block],
            "_ends": block.cumsum(axis=1).tolist(),
        }
        write_json(spark, f"{matrix_dir}/block{block_idx}.json", record)
    blocks = spark.read.schema("_sender array<int>, _ends array<array<bigint>>").json(
        matrix_dir
    )
    return blocks.selectExpr("inline(arrays_zip(_sender, _ends))")


def _shard_of_rank(shards: int) -> Column:
    """Find a row's shard by binary search: the number of ``_ends`` at or below its ``_rank``."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get("_ends", index + step - 1) <= F.col("_rank")
        return F.when(can_advance, index + step).otherwise(index)

    steps = [1 << power for power in reversed(range(shards.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _permute_shards(assigned: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign slots within each shard, ordered by a new random key.

    Rows are partitioned by key range, so one shard can be spread across several tasks.
    """
    n_partitions = get_shuffle_partitions(assigned.sparkSession)
    splits_per_shard = math.ceil(n_partitions / shards)
    keyed = assigned.withColumn(
        "_draw", F.xxhash64(F.lit(seed), "shard", "_sender", "_rank")
    )
    split_expr = f"int(shard * {splits_per_shard} + (((_draw >> 32) + {2**31}) * {splits_per_shard} >> 32))"
    rows = keyed.withColumn("_piece", F.expr(split_expr))

    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("_piece")) - F.col(
        "count"
    )
    split_offsets = (
        rows.groupBy("shard", "_piece").count().select("_piece", offset.alias("_start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("_piece").orderBy("_draw", "_sender")
    )
    repartitioned = rows.repartitionById(
        min(shards * splits_per_shard, 2 * n_partitions), "_piece"
    )
    # The offsets are safe to broadcast: one small row per shard or task.
    numbered = repartitioned.withColumn("_place", row_number).join(
        F.broadcast(split_offsets), "_piece"
    )
    return numbered.withColumn("slot", F.expr("_start + _place - 1"))
