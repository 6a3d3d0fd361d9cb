"""Read source tables as Parquet file streams."""

from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from segmentry.sources.tables import SCHEMAS

# Default trigger: process all available data, then stop. To keep a job running, pass a trigger
# such as {"processingTime": "1 minute"} instead.
AVAILABLE_NOW_TRIGGER = MappingProxyType({"availableNow": True})


def read_feed(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)
