"""Resumable pipeline from the source tables to the persisted model matrix."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.aggregates import aggregate
from segmentry.operators.duplicates import union_all
from segmentry.operators.joins import join_missing_columns
from segmentry.operators.splitting import SPLITS
from segmentry.plans import job
from segmentry.plans.properties.acquire import acquire_property_snapshot
from segmentry.plans.properties.exploration import exploration_table
from segmentry.plans.properties.modelling import feature_table, model_matrix
from segmentry.scratch import create_local_table
from segmentry.session import run_concurrently
from segmentry.sources.parquet import resolve_output_dir
from segmentry.sources.snapshots import Snapshot, get_or_build_snapshot


def prepare_stages(
    spark: SparkSession, data_dir: str, folder: str, refresh: bool = False
) -> dict[str, DataFrame]:
    """Build or reuse the ``snapshot``, ``exploration``, ``features`` and ``matrix`` stages.

    Each stage records the version stamp of its parent. A completed stage is reused only if that
    stamp still matches, so even an interrupted refresh never mixes old and new rows.
    """
    snapshot = _prepare_snapshot_stage(spark, data_dir, folder, refresh)
    exploration, (features, matrix) = run_concurrently(
        spark,
        lambda: _derive_stage(snapshot, folder, "exploration", exploration_table),
        lambda: _prepare_modelling_stages(snapshot, folder),
    )
    return {
        "snapshot": snapshot.rows,
        "exploration": exploration.rows,
        "features": features.rows,
        "matrix": matrix.rows,
    }


@job
def run_acquire_and_prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Run or resume all stages up to the model matrix, and summarise their output by split."""
    stages = prepare_stages(
        spark, data_dir, resolve_output_dir(spark, output_dir), refresh
    )
    stage_dfs, expected_keys = [], []
    for name, df in stages.items():
        has_split = "split" in df.columns
        split_col = df["split"] if has_split else F.lit("all")
        stage_dfs.append(
            df.select(
                F.lit(name).alias("stage"), split_col.alias("split"), "transaction_id"
            )
        )
        expected_keys += [(name, split) for split in (SPLITS if has_split else ["all"])]
    agg_exprs = [
        "count(*) AS n_rows",
        "min(transaction_id) AS min_transaction_id",
        "max(transaction_id) AS max_transaction_id",
    ]
    summary = aggregate(union_all(stage_dfs), ["stage", "split"], agg_exprs)
    keys_df = create_local_table(spark, expected_keys, "stage string, split string")
    return keys_df.join(summary, ["stage", "split"], "left").fillna(0, ["n_rows"])


@job
def model_matrix_with_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the persisted model matrix to the training target, each sale's unscaled pricing error."""
    folder = resolve_output_dir(spark, output_dir)
    features, matrix = _prepare_modelling_stages(
        _prepare_snapshot_stage(spark, data_dir, folder), folder
    )
    return join_missing_columns(matrix.rows, features.rows, ["transaction_id"])


def _prepare_snapshot_stage(
    spark: SparkSession, data_dir: str, folder: str, refresh: bool = False
) -> Snapshot:
    acquire = partial(acquire_property_snapshot, spark, data_dir)
    return get_or_build_snapshot(
        spark, folder, "snapshot", data_dir, acquire, refresh=refresh
    )


def _prepare_modelling_stages(
    snapshot: Snapshot, folder: str
) -> tuple[Snapshot, Snapshot]:
    features = _derive_stage(snapshot, folder, "features", feature_table)
    return features, _derive_stage(features, folder, "matrix", model_matrix)


def _derive_stage(
    parent: Snapshot,
    folder: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> Snapshot:
    spark = parent.rows.sparkSession
    build = partial(transform, parent.rows)
    return get_or_build_snapshot(
        spark, folder, name, parent.stamp, build, partition_by=["split"]
    )
