"""Versioned persistence for fitted stages and pipelines."""

from importlib import import_module

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession

from segmentry.sources.versions import list_versions, get_current_version, write_version


def save_model(spark: SparkSession, model: Transformer, model_dir: str) -> None:
    """Save a model, including all its stages and their tables, as a new version in ``model_dir``.

    The version is committed only once it is fully written. An interrupted save leaves the previous
    version current, and a model that is already loaded keeps reading its own version's tables.
    """
    metadata = {"module": type(model).__module__, "class": type(model).__name__}
    write_version(spark, model_dir, model.save, metadata)


def has_model(spark: SparkSession, model_dir: str) -> bool:
    """Return whether ``model_dir`` contains a committed model version."""
    return any(version.record for version in list_versions(spark, model_dir))


def load_model(spark: SparkSession, model_dir: str) -> Transformer:
    """Load the latest committed model, which transforms exactly as it did when saved.

    Raises ``CorruptTableError`` if files have since been added to or removed from its tables.
    """
    path, metadata = get_current_version(spark, model_dir)
    return getattr(import_module(metadata["module"]), metadata["class"]).load(path)


def get_stage[S: Transformer](pipeline: PipelineModel, stage_class: type[S]) -> S:
    """Return a fitted pipeline's only ``stage_class`` stage, to inspect or override its params."""
    (stage,) = (stage for stage in pipeline.stages if isinstance(stage, stage_class))
    return stage
