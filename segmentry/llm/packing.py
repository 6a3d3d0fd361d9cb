"""Pack training batches using length buckets whose boundaries minimise padding.

Texts are tokenized once and their token ids are staged. Batch assignments are planned on metadata
only and joined back to the staged token ids, which are then shuffled once into their batches.
"""

import math
import random
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.rows import stage_by_partition, join_partition_plan
from segmentry.llm.texts import slice_by_size, text_bytes
from segmentry.llm.tokenizing import ID_BYTES, Encoder
from segmentry.operators.ordering import add_row_numbers
from segmentry.scratch import create_local_table
from segmentry.session import get_shuffle_partitions

_SEQUENCE_SCHEMA = (
    "doc_id bigint, text_hash bigint, offset bigint, n_tokens bigint, ids binary"
)
_LAYOUT_SCHEMA = """
    n_tokens bigint, bucket int, padded_length bigint, batch_size bigint, first_batch bigint
"""
_TEXT_BYTES_PER_STEP = 8_000_000


def pack_batches(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    pad_id: int | None = None,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack all tokens into padded batches.

    Each document is split into sequences of ``max_length`` tokens; the last may be shorter. The
    sequence length histogram determines the boundaries of at most ``buckets`` buckets. Sequences
    are padded to their bucket's boundary and assigned in seeded order to batches of at most
    ``batch_tokens`` tokens, so each bucket has at most one partial batch. The seed also controls
    how batches from different buckets are interleaved.

    Returns one row per sequence: ``doc_id``, ``copy``, ``offset`` (of its first token in the
    document), ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` (both
    consecutive from 0), ``text_hash`` and ``input_ids``. ``input_ids`` holds the token ids,
    right-padded with ``pad_id`` (default: ``end_id``), as the bytes of a ``token_id_dtype`` array.
    Batches are sorted and never span partitions.

    ``text_hash`` distinguishes texts that share an id. Rows with the same id and text are all
    packed independently, and ``copy`` numbers them from 0. A null or empty text produces only the
    end token, and null ids are treated like any other id. The result does not depend on input order
    or partitioning. Other columns are ignored, and empty input produces empty output.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "There must be a bucket, and a batch must hold a sequence of max_length"
        )
    spark = docs.sparkSession
    pad_id = end_id if pad_id is None else pad_id
    dtype = token_id_dtype(encoder, end_id, pad_id)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_bytes("text").alias("text")
    )
    split_sequences = partial(_split_into_sequences, encoder, end_id, max_length, dtype)
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    sequences = stage_by_partition(hashed.mapInArrow(split_sequences, _SEQUENCE_SCHEMA))

    # The histogram and the layout have at most max_length rows.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    layout, n_batches = _build_batch_layout(
        histogram, compute_bucket_boundaries(histogram, buckets), batch_tokens
    )
    plans = _build_partition_plans(
        sequences, create_local_table(spark, layout, _LAYOUT_SCHEMA), n_batches, seed
    )
    assigned = join_partition_plan(sequences, plans).withColumn(
        "plan", F.expr("plans[int(_rank)]")
    )
    meta_cols = [
        "doc_id",
        "plan.copy",
        "offset",
        "n_tokens",
        "plan.bucket",
        "plan.padded_length",
    ]
    rows = assigned.select(*meta_cols, "plan.batch_id", "plan.slot", "text_hash", "ids")

    n_partitions = get_shuffle_partitions(spark)
    partition_id = F.expr(f"int(batch_id * {n_partitions} div {max(n_batches, 1)})")
    batches = rows.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "batch_id", "slot"
    )
    pad_hex = np.array(pad_id, dtype).tobytes().hex()
    padded_ids = F.expr(
        f"rpad(ids, int(padded_length * {dtype.itemsize}), X'{pad_hex}')"
    )
    return batches.withColumn("input_ids", padded_ids).drop("ids")


def token_id_dtype(encoder: Encoder, *special_ids: int) -> np.dtype:
    """Return the little-endian dtype for packed token ids: uint16 if all fit, otherwise uint32."""
    return np.dtype(
        "<u2" if max([encoder.vocabulary_size - 1, *special_ids]) < 2**16 else "<u4"
    )


def compute_bucket_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the ascending bucket upper bounds that minimise padding for a length histogram.

    Dynamic programming adds one bucket at a time, each in time linear in the number of lengths.
    """
    lengths = [0, *sorted(histogram)]
    cum_counts = list(
        accumulate((histogram[length] for length in lengths[1:]), initial=0)
    )
    costs = [length * count for length, count in zip(lengths, cum_counts, strict=True)]
    backpointers = [[0] * len(lengths)]
    for _ in range(min(buckets, len(histogram)) - 1):
        costs, splits = _add_bucket(costs, lengths, cum_counts)
        backpointers.append(splits)

    boundaries, end_index = [], len(histogram)
    while end_index:
        boundaries.append(lengths[end_index])
        end_index = backpointers.pop()[end_index]
    return boundaries[::-1]


def _add_bucket(
    costs: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Return each length prefix's minimum padded size and last split point with one more bucket.

    Uses the convex hull trick: the cost with a last bucket covering indices (i, j] is a linear
    function of ``lengths[j]`` plus a term independent of i, so only the lower envelope of those
    lines needs to be kept.
    """

    def cost(i: int, j: int) -> int:
        return costs[i] + lengths[j] * (cum_counts[j] - cum_counts[i])

    def is_dominated(left: int, mid: int, right: int) -> bool:
        scaled_slope = (costs[right] - costs[left]) * (
            cum_counts[mid] - cum_counts[left]
        )
        return scaled_slope <= (costs[mid] - costs[left]) * (
            cum_counts[right] - cum_counts[left]
        )

    envelope, splits = deque([0]), [0]
    for j in range(1, len(lengths)):
        while len(envelope) > 1 and cost(envelope[1], j) < cost(envelope[0], j):
            envelope.popleft()
        splits.append(envelope[0])
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], j):
            envelope.pop()
        envelope.append(j)
    return [cost(i, j) for j, i in enumerate(splits)], splits


def _build_batch_layout(
    histogram: Mapping[int, int], boundaries: list[int], batch_tokens: int
) -> tuple[list[tuple], int]:
    """Return one ``_LAYOUT_SCHEMA`` row per sequence length, and the total number of batches."""
    rows, first_batch, prev_boundary = [], 0, 0
    for bucket, boundary in enumerate(boundaries):
        lengths = [length for length in histogram if prev_boundary < length <= boundary]
        batch_size = batch_tokens // boundary
        rows += [
            (length, bucket, boundary, batch_size, first_batch) for length in lengths
        ]
        first_batch += (sum(map(histogram.get, lengths)) + batch_size - 1) // batch_size
        prev_boundary = boundary
    return rows, first_batch


def _build_partition_plans(
    sequences: DataFrame, layout: DataFrame, n_batches: int, seed: int
) -> DataFrame:
    """Build a ``plans`` array of batch assignments per source partition, sorted by ``_rank``."""
    row_id_cols = ["_sender", "_rank"]
    metadata = sequences.selectExpr(
        "struct(doc_id, text_hash, offset) AS key", "n_tokens", *row_id_cols
    )
    copies = add_row_numbers(metadata, row_id_cols, "nth", ["key"])
    sort_keys = [F.xxhash64(F.lit(seed), "key", "nth"), "key", "nth"]
    numbered = add_row_numbers(
        copies.join(F.broadcast(layout), "n_tokens"), sort_keys, "place", ["bucket"]
    )
    batch_id = _interleave_batches(
        F.expr("first_batch + (place - 1) div batch_size"), n_batches, seed
    )
    plan = F.struct(
        "_rank",
        F.expr("nth - 1 AS copy"),
        "bucket",
        "padded_length",
        batch_id.alias("batch_id"),
        F.expr("int((place - 1) % batch_size) AS slot"),
    )
    return numbered.groupBy("_sender").agg(
        F.sort_array(F.collect_list(plan)).alias("plans")
    )


def _interleave_batches(batch_id: Column, n_batches: int, seed: int) -> Column:
    """Permute batch ids so that each bucket's batches are spread evenly through the output.

    Uses a seeded offset and a stride of about ``n_batches`` divided by the golden ratio.
    """
    n_batches = max(n_batches, 1)
    golden_stride = round(n_batches * (math.sqrt(5) - 1) / 2)
    stride = next(
        stride for stride in count(golden_stride) if math.gcd(stride, n_batches) == 1
    )
    offset = random.Random(seed).randrange(n_batches)
    return ((batch_id.cast("decimal(19, 0)") * stride + offset) % n_batches).cast(
        "bigint"
    )


def _split_into_sequences(
    encoder: Encoder,
    end_id: int,
    max_length: int,
    kind: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_STEP
        ):
            encoded = encoder.encode(batch["text"][chunk])
            token_counts = pc.binary_length(encoded).to_numpy() // ID_BYTES
            ids = np.frombuffer(b"".join(encoded.to_pylist()), np.uint32).astype(kind)
            ids = np.insert(ids, token_counts.cumsum(), end_id)

            doc_idx = np.repeat(
                np.arange(len(token_counts)), token_counts // max_length + 1
            )
            offsets = (
                np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
            ) * max_length
            lengths = np.minimum(token_counts[doc_idx] + 1 - offsets, max_length)
            sequences = [
                sequence.tobytes() for sequence in np.split(ids, lengths.cumsum()[:-1])
            ]
            key_cols = (
                batch[chunk].select(["doc_id", "text_hash"]).take(doc_idx).columns
            )
            yield pa.record_batch(
                [*key_cols, offsets, lengths, sequences], _SEQUENCE_SCHEMA.split()[::2]
            )
