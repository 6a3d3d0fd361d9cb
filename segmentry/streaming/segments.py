"""Assign segments to a stream of customers using a saved segmentation model."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from segmentry.operators.filters import filter_not_null
from segmentry.operators.segments import Segmentation
from segmentry.operators.splitting import IS_TRAIN
from segmentry.plans.mall import MEASURES, for_segmenting
from segmentry.streaming.feeds import AVAILABLE_NOW_TRIGGER

SCHEMA = "customer_id bigint, is_train boolean, cluster int, sq_distance double"


def label_customers(
    stream_df: DataFrame,
    model_dir: str,
    output_dir: str,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that appends the segment of each incoming customer with no null features.

    The model is loaded once and inlined as literals in a stateless plan. Spark's file sink commits
    each batch exactly once, even across restarts.
    """
    model = Segmentation.load(stream_df.sparkSession, model_dir)
    labelled_df = model.transform(for_segmenting(filter_not_null(stream_df, MEASURES)))
    output_df = labelled_df.selectExpr(
        "customer_id", f"{IS_TRAIN} AS is_train", "cluster", "sq_distance"
    )
    return output_df.writeStream.trigger(**trigger).start(
        f"{output_dir}/customer_segments/rows",
        format="parquet",
        checkpointLocation=f"{output_dir}/customer_segments/progress",
    )


def read_labelled_customers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the labelled customers from all committed batches."""
    return spark.read.schema(SCHEMA).parquet(f"{output_dir}/customer_segments/rows")
