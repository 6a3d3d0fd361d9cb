"""Materialize intermediate results so they are computed once and survive executor loss.

Results are written to the shared scratch directory configured by ``spark.checkpoint.dir``.
"""

import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmentry.sources.files import list_names

# Maximum row count of a summary that is inlined in query plans instead of staged to storage.
MAX_LOCAL_ROWS = 10_000


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="segmentry-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with few columns, preserving its partitioning and row order."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Stage a wide DataFrame as Parquet so that later scans benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_bucketed(
    df: DataFrame, key: str, num_buckets: int, is_grouped: bool = False
) -> DataFrame:
    """Stage ``df`` bucketed and sorted by ``key``, so joins on it shuffle only the other side.

    Set ``is_grouped`` to skip the shuffle if rows are already grouped with few keys per partition.
    """
    spark = df.sparkSession
    table_name = f"segmentry_{uuid.uuid4().hex}"
    partitioned_df = df if is_grouped else df.repartition(num_buckets, key)
    writer = partitioned_df.write.bucketBy(num_buckets, key).sortBy(key)
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, "staged")
    )
    staged_df = spark.table(table_name)
    # Drops only the catalog entry. The files remain, and the plan already has the bucket spec.
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


def stage_partitions(
    df: DataFrame, column: str, num_partitions: int
) -> list[DataFrame]:
    """Stage ``df`` in one pass and return a DataFrame per zero-based partition ID in ``column``."""
    spark = df.sparkSession
    schema = df.drop(column).schema
    path = new_scratch_path(spark, "staged")
    df.write.partitionBy(column).parquet(path)
    written_dirs = list_names(spark, path)
    return [
        (
            spark.read.schema(schema).parquet(f"{path}/{partition_dir}")
            if (partition_dir := f"{column}={partition_id}") in written_dirs
            else create_local_table(spark, [], schema)
        )
        for partition_id in range(num_partitions)
    ]


def materialize(summary: DataFrame, stage_if_long: bool = True) -> DataFrame:
    """Materialize a summary so that the planner has accurate size statistics for it.

    A summary of up to ``MAX_LOCAL_ROWS`` rows becomes a local relation, and nothing is written. A
    larger one stays distributed and is staged, reusing the shuffle output from the size check.
    Callers that persist large summaries themselves can pass ``stage_if_long=False`` to skip
    staging, and use ``isLocal`` to distinguish the two cases.
    """
    # Unlike a second action on the summary itself, actions on its executed plan reuse its stages.
    spark, jdf = summary.sparkSession, summary._jdf
    create_args = jdf.queryExecution().toRdd(), jdf.schema(), jdf.isStreaming()
    executed_df = DataFrame(
        spark._jsparkSession.internalCreateDataFrame(*create_args), spark
    )
    first_rows = executed_df.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if first_rows.num_rows > MAX_LOCAL_ROWS:
        return stage(executed_df) if stage_if_long else executed_df
    return spark.createDataFrame(first_rows, executed_df.schema)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of literal rows that Spark can read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
