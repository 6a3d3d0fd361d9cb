"""A merge-on-read Parquet table that commits numbered batches of changes atomically."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.columns import conform_to_schema
from segmentry.scratch import create_local_table
from segmentry.sources.files import list_names, read_json, write_json
from segmentry.sources.parquet import write_table
from segmentry.sources.versions import get_current_version


@dataclass(frozen=True)
class MergedTable:
    """A table that stores batches as separate parts and merges them on read with ``resolve``.

    ``resolve`` must give the same result on partially merged input, as max and sum do. Each batch
    writes only its own rows and then commits a manifest listing the active parts, so readers never
    see a partial merge. A part is compacted with all newer parts once their combined row count
    reaches its own, which keeps the number of parts logarithmic. Superseded parts are retained for
    in-flight readers. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    resolve: Callable[[DataFrame], DataFrame]

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._manifest()["batch"]

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        parts = self._manifest()["parts"]
        return self._resolved(parts) if len(parts) > 1 else self._read_parts(parts)

    def merge(self, batch_id: int, changes_df: DataFrame) -> None:
        """Merge a batch of changes, unless that batch is already committed.

        The changes must already be resolved within the batch. A replayed batch is still evaluated,
        because a stateful stream needs that to commit its state.
        """
        manifest = self._manifest()
        if batch_id <= manifest["batch"]:
            changes_df.write.format("noop").mode("append").save()
            return
        parts = manifest["parts"] | self._write_part(f"changes-{batch_id}", changes_df)
        if parts_to_compact := _select_parts_to_compact(parts):
            parts = {
                name: n_rows
                for name, n_rows in parts.items()
                if name not in parts_to_compact
            }
            parts |= self._write_part(
                f"compacted-{batch_id}", self._resolved(parts_to_compact)
            )
        write_json(
            self.spark,
            self._manifest_file(batch_id),
            {"batch": batch_id, "parts": parts},
        )

    def superseded_folders(self) -> list[str]:
        """List the directories of superseded parts, for a retention job to delete."""
        manifest = self._manifest()
        return [
            f"{self.path}/parts/{name}"
            for name in sorted(list_names(self.spark, f"{self.path}/parts"))
            if name not in manifest["parts"]
            and int(name.split("-")[1]) <= manifest["batch"]
        ]

    def _write_part(self, name: str, df: DataFrame) -> dict[str, int]:
        """Write a part, superseding any interrupted attempt.

        Returns ``{name: n_rows}``, or an empty dict if the part has no rows.
        """
        n_rows = write_table(
            conform_to_schema(df, self.schema), f"{self.path}/parts", name
        ).count()
        return {name: n_rows} if n_rows else {}

    def _resolved(self, parts: Iterable[str]) -> DataFrame:
        return conform_to_schema(self.resolve(self._read_parts(parts)), self.schema)

    def _read_parts(self, parts: Iterable[str]) -> DataFrame:
        paths = [
            get_current_version(self.spark, f"{self.path}/parts/{name}").path
            for name in parts
        ]
        if not paths:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _manifest(self) -> dict[str, Any]:
        names = list_names(self.spark, f"{self.path}/manifests")
        batch_ids = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        for batch_id in sorted(batch_ids, reverse=True):
            if manifest := read_json(self.spark, self._manifest_file(batch_id)):
                return manifest
        return {"batch": -1, "parts": {}}

    def _manifest_file(self, batch_id: int) -> str:
        return f"{self.path}/manifests/{batch_id}.json"


def _select_parts_to_compact(parts: dict[str, int]) -> list[str]:
    """Return the oldest part with no more rows than all newer parts combined, plus those parts."""
    n_newer_rows = sum(parts.values())
    for index, n_rows in enumerate(parts.values()):
        n_newer_rows -= n_rows
        if n_rows <= n_newer_rows:
            return list(parts)[index:]
    return []
