"""Sharded on-disk storage for token ids that can be queried without decoding.

A store is a directory. ``shards`` contains one Zstandard-compressed Parquet file per shard, whose
single row holds the document ids, document lengths and a wavelet matrix of the tokens. Spark
commits these files, so task retries leave no partial output. ``manifest.json`` is written last and
records the global start offset of each range partition (the documents written by one task).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.texts import text_bytes
from segmentry.llm.tokenizing import ID_BYTES, Encoder
from segmentry.llm.wavelet import WaveletMatrix
from segmentry.scratch import create_local_table
from segmentry.sources.files import read_json, write_json

_SHARD_SCHEMA = """
    start_in_range bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>,
    planes binary, ranks binary
"""
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class _Shard:
    """A deserialised shard file. Document i spans positions ``bounds[i]`` to ``bounds[i + 1]``."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def locate(self, positions: np.ndarray) -> list:
        """Map shard-local positions to global positions, document ids and in-document offsets."""
        doc_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        return [
            self.start + positions,
            self.doc_ids.take(doc_indices),
            positions - self.bounds[doc_indices],
        ]


class TokenStore:
    """The token sequence of a corpus, indexed by zero-based global position across all shards."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = read_json(spark, f"{path}/manifest.json")
        if manifest is None:
            raise ValueError(f"{path} holds no finished token store")
        self.n_tokens = manifest["n_tokens"]
        shards = spark.read.schema(f"{_SHARD_SCHEMA}, range int").parquet(
            f"{path}/shards"
        )
        ranges = create_local_table(
            spark, manifest["range_starts"], "range int, range_start bigint"
        )
        self._range_starts = manifest["range_starts"]
        self._shards = shards.join(F.broadcast(ranges), "range")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoder: Encoder,
        end_id: int,
        shard_tokens: int = 1 << 23,
    ) -> "TokenStore":
        """Write each document's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

        A shard is flushed once it reaches ``shard_tokens``, but documents are never split across
        shards. A null or empty text is stored as just ``end_id``. Null ids sort last, ties are
        broken by text hash, and duplicate rows are kept. Other columns are ignored, and empty input
        produces an empty store. Fails if ``path`` already contains a store.
        """
        spark = docs.sparkSession
        texts = docs.select(
            F.col("doc_id").cast("bigint"),
            text_bytes("text").alias("text"),
            F.spark_partition_id().alias("origin"),
        ).withColumn("digest", F.xxhash64("text"))
        sort_keys = [F.asc_nulls_last("doc_id"), "digest"]
        sorted_df = texts.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
            *sort_keys
        )
        build_fn = partial(_build_shards, encoder, end_id, shard_tokens)
        shards = sorted_df.mapInArrow(build_fn, _SHARD_SCHEMA).withColumn(
            "range", F.spark_partition_id()
        )
        shards.write.options(maxRecordsPerFile=1, compression="zstd").parquet(
            f"{path}/shards"
        )

        written_df = spark.read.schema(shards.schema).parquet(f"{path}/shards")
        range_sizes = dict(
            sorted(written_df.groupBy("range").sum("n_tokens").collect())
        )
        *starts, total_tokens = accumulate(range_sizes.values(), initial=0)
        range_starts = list(zip(range_sizes, starts, strict=True))
        manifest = {
            "n_tokens": total_tokens,
            "end_id": end_id,
            "range_starts": range_starts,
        }
        write_json(spark, f"{path}/manifest.json", manifest)
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` and ``ids``, packed as little-endian uint32."""

        def read_shard(shard: _Shard) -> Iterator[list]:
            token_ids = np.split(shard.matrix.decode(), shard.bounds[1:-1])
            for doc_indices in _iter_batches(np.arange(len(token_ids))):
                packed = [token_ids[i].astype("<u4").tobytes() for i in doc_indices]
                yield [
                    shard.doc_ids.take(doc_indices),
                    shard.start + shard.bounds[doc_indices],
                    packed,
                ]

        return _read_shards(
            self._shards, read_shard, doc_id="bigint", start="bigint", ids="binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Look up ``doc_id``, ``offset`` and ``token`` for each distinct in-bounds ``position``."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def read_shard(shard: _Shard) -> Iterator[list]:
            start, end = np.searchsorted(
                unique_positions, [shard.start, shard.start + shard.matrix.length]
            )
            for local_positions in _iter_batches(
                unique_positions[start:end] - shard.start
            ):
                yield [
                    *shard.locate(local_positions),
                    shard.matrix.access(local_positions),
                ]

        range_ids, starts = np.array(self._range_starts, np.int64).reshape(-1, 2).T
        has_positions = (
            np.diff(np.searchsorted(unique_positions, [*starts, self.n_tokens])) > 0
        )
        shards = self._shards.filter(
            F.col("range").isin(range_ids[has_positions].tolist())
        )
        column_types = dict.fromkeys(
            ["position", "doc_id", "offset", "token"], "bigint"
        )
        return _read_shards(shards, read_shard, **column_types)

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return the occurrence count ``n`` of each distinct requested ``token``."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def read_shard(shard: _Shard) -> Iterator[list]:
            yield [
                unique_tokens,
                np.fromiter(map(shard.matrix.count, unique_tokens.tolist()), np.int64),
            ]

        counts = _read_shards(self._shards, read_shard, token="bigint", n="bigint")
        return counts.groupBy("token").agg(F.sum("n").alias("n"))

    def occurrences(self, token: int) -> DataFrame:
        """Find every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def read_shard(shard: _Shard) -> Iterator[list]:
            for occurrence_indices in _iter_batches(
                np.arange(shard.matrix.count(token))
            ):
                yield shard.locate(shard.matrix.select(token, occurrence_indices))

        return _read_shards(
            self._shards,
            read_shard,
            position="bigint",
            doc_id="bigint",
            offset="bigint",
        )


def _read_shards(
    shards: DataFrame,
    read_shard: Callable[[_Shard], Iterable[list]],
    **column_types: str,
) -> DataFrame:
    """Build a DataFrame from the column batches that ``read_shard`` yields for each shard."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _deserialise_shards(batches):
            for columns in read_shard(shard):
                yield pa.record_batch(columns, list(column_types))

    return shards.mapInArrow(
        read_partition,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )


def _build_shards(
    encoder: Encoder, end_id: int, shard_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    levels = max(encoder.vocabulary_size - 1, end_id, 1).bit_length()
    start = 0
    for doc_ids, doc_lengths, token_ids in _tokenize_into_shards(
        encoder, end_id, shard_tokens, batches
    ):
        matrix = WaveletMatrix.build(np.frombuffer(token_ids, np.uint32), levels)
        yield pa.record_batch(
            {
                "start_in_range": [start],
                "n_tokens": [matrix.length],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_lengths": [doc_lengths],
                "planes": [matrix.planes.tobytes()],
                "ranks": [matrix.ranks.tobytes()],
            }
        )
        start += matrix.length


def _tokenize_into_shards(
    encoder: Encoder, end_id: int, shard_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[list, list, bytearray]]:
    """Yield the document ids, document lengths and token ids of each shard in a range partition."""
    end_bytes = np.uint32(end_id).tobytes()
    doc_ids = []
    doc_lengths = []
    token_ids = bytearray()
    for batch in batches:
        for doc_id, tokens in zip(
            batch["doc_id"], encoder.encode(batch["text"]), strict=True
        ):
            encoded = tokens.as_py() + end_bytes
            doc_ids.append(doc_id.as_py())
            doc_lengths.append(len(encoded) // ID_BYTES)
            token_ids += encoded
            if len(token_ids) >= shard_tokens * ID_BYTES:
                yield doc_ids, doc_lengths, token_ids
                doc_ids = []
                doc_lengths = []
                token_ids = bytearray()
    if doc_ids:
        yield doc_ids, doc_lengths, token_ids


def _deserialise_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[_Shard]:
    for batch in batches:
        for row in batch.to_struct_array():
            planes = row["planes"].as_buffer()
            ranks = row["ranks"].as_buffer()
            yield _Shard(
                start=row["range_start"].as_py() + row["start_in_range"].as_py(),
                doc_ids=row["doc_ids"].values,
                bounds=np.append(0, np.cumsum(row["doc_lengths"].values)),
                matrix=WaveletMatrix.from_bytes(row["n_tokens"].as_py(), planes, ranks),
            )


def _iter_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(values), _ROWS_PER_BATCH):
        yield values[start : start + _ROWS_PER_BATCH]
