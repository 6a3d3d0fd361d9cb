"""Base classes for pipeline stages: param declarations and persistence in ``pyspark.ml`` layout."""

from collections.abc import Mapping, Sequence
from functools import partial
from types import SimpleNamespace
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from segmentry.operators.columns import require_columns
from segmentry.operators.filters import select_fit_rows
from segmentry.session import run_concurrently
from segmentry.sources.files import list_names, read_json, write_json
from segmentry.sources.parquet import read_files, write_files

_METADATA_PATH = "metadata/part-00000"
_REQUIRED = object()


class StageParam(Param):
    """A ``Param`` named after its class attribute. Values must be JSON-serializable."""

    def __init__(self, doc: str, default: Any = _REQUIRED):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLReadable, MLWritable):
    """Base stage. Params hold settings and small fitted values; ``tables`` can be of any size."""

    def __init__(self, tables: Mapping[str, DataFrame] | None = None, **settings: Any):
        super().__init__()
        self.tables = dict(tables or {})
        self._setDefault(
            **{p.name: p.default for p in self.params if p.default is not _REQUIRED}
        )
        self._set(**settings)
        if missing := [
            param.name for param in self.params if not self.isDefined(param)
        ]:
            raise TypeError(
                f"{type(self).__name__} needs the settings: {', '.join(missing)}"
            )

    @property
    def settings(self) -> SimpleNamespace:
        """The current value of every param."""
        return SimpleNamespace(
            **{param.name: self.getOrDefault(param) for param in self.params}
        )

    def write(self) -> MLWriter:
        """Return a writer that saves the params as JSON and the tables as Parquet."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader for saved stages of this class. Tables are read in place, not copied."""
        return _StageReader(cls)


class Learner(Stage, Estimator):
    """An estimator that can be fitted on a filtered subset of its input rows."""

    fit_on = StageParam("SQL condition for the rows to learn from; None for all", None)
    skip_absent = StageParam(
        "whether to pass over columns that an earlier stage has dropped", False
    )

    def _known_rows(self, df: DataFrame) -> DataFrame:
        return select_fit_rows(df, self.settings.fit_on)

    def _present(self, df: DataFrame, columns: Sequence[str]) -> list[str]:
        if not self.settings.skip_absent:
            require_columns(df, columns)
        return [column for column in columns if column in df.columns]


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        """Write the tables from the executors first, then the metadata that references them."""
        spark, stage = self.sparkSession, self._stage
        if list_names(spark, path):
            raise FileExistsError(f"{path} is not empty")
        tables = enumerate(stage.tables.values())
        writes = [partial(write_files, df, f"{path}/table{i}") for i, df in tables]
        manifests = run_concurrently(spark, *writes)
        metadata = {
            "class": _class_name(type(stage)),
            "uid": stage.uid,
            "sparkVersion": spark.version,
            "paramMap": vars(stage.settings),
            "tables": dict(zip(stage.tables, manifests, strict=True)),
        }
        write_json(spark, f"{path}/{_METADATA_PATH}", metadata)


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        metadata = read_json(spark, f"{path}/{_METADATA_PATH}")
        if metadata is None or metadata["class"] != _class_name(self._kind):
            raise FileNotFoundError(
                f"There is no complete {self._kind.__name__} at {path}"
            )
        tables = {
            name: read_files(spark, f"{path}/table{i}", manifest)
            for i, (name, manifest) in enumerate(metadata["tables"].items())
        }
        return self._kind(tables, **metadata["paramMap"])._resetUid(metadata["uid"])


def _class_name(kind: type) -> str:
    return f"{kind.__module__}.{kind.__name__}"
