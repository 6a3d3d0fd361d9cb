"""SimHash near-duplicate detection using a grid index over per-segment popcounts.

Each fingerprint maps to a point with one coordinate per segment: the segment's number of set bits.
Flipping a bit moves the point by one step, so the Manhattan distance between two points never
exceeds the Hamming distance between their fingerprints. A range join on the grid therefore finds
every near-duplicate pair, and an exact Hamming distance check removes the false positives.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.components import connected_components
from segmentry.llm.rows import AliasedFrame, filter_by_decisions
from segmentry.llm.texts import text_bytes
from segmentry.operators.joins import join_inner, join_lookups
from segmentry.scratch import stage

HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents by linking fingerprints within a Hamming distance of ``max_distance``.

    Returns, per input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the
    smallest id in the connected component), ``kept`` (true for one row with that id) and
    ``row_key``.

    Null texts and texts without words have a zero fingerprint, which is matched like any other.
    Texts are never truncated. Null ids sort last, and fully identical rows all get the same
    result. Other columns are ignored, and empty input produces empty output.
    """
    aliased = AliasedFrame(docs)
    fingerprints = stage(
        aliased.rows.select(
            aliased["doc_id"].alias("doc_id"),
            fingerprint(aliased["text"], shingle_size).alias("bits"),
            aliased.row_key().alias("row_key"),
        )
    )
    leader_expr = F.expr(
        "min(struct(isnull(doc_id) AS lacks_id, doc_id, row_key)) AS leader"
    )
    distinct_df = stage(
        fingerprints.groupBy("bits").agg(leader_expr, F.count("*").alias("n_rows"))
    )
    roots = connected_components(
        stage(find_near_pairs(distinct_df, max_distance))
    ).toDF("bits", "root")

    # Only fingerprints with a near or exact duplicate need a leader (canonical row) lookup.
    duplicates = distinct_df.join(roots, "bits", "left").filter(
        "root IS NOT NULL OR n_rows > 1"
    )
    members = stage(
        duplicates.selectExpr("bits", "coalesce(root, bits) AS root", "leader")
    )
    leaders = stage(members.groupBy("root").agg(F.min("leader").alias("leader")))
    leader_lookup = stage(
        join_inner(members.drop("leader"), leaders, ["root"]).drop("root")
    )
    return join_lookups(fingerprints, [(leader_lookup, ["bits"])]).selectExpr(
        "doc_id",
        "lower(lpad(hex(bits), 16, '0')) AS fingerprint",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(leader.row_key = row_key, true) AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per ``find_near_duplicates`` group."""
    return filter_by_decisions(
        docs, find_near_duplicates(docs, shingle_size, max_distance)
    )


def fingerprint(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text from its shingles of ``shingle_size`` words.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting repeats.
    ASCII letters are lowercased. A text shorter than one shingle is treated as a single shingle.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        bits = b"".join(_compute_simhash(text.as_py(), shingle_size) for text in texts)
        return pa.array(np.frombuffer(bits, np.int64))

    return simhash(text_bytes(text))


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Find all pairs ``a`` < ``b`` of distinct fingerprints in ``bits`` within ``max_distance``.

    Points within that Manhattan distance share a grid cell halfway between them, so each side is
    exploded to the cells within half the distance and equi-joined on the cell. Narrow segments keep
    the grid sparse: with 2 bits each, two unrelated texts share a cell with probability 2e-14.
    Each point then expands to about 49 cells for a distance of 2, and about 1,200 for 3 or 4.

    Large duplicate groups do not skew the join. Exact duplicates are already a single fingerprint,
    and near duplicates are spread out, since flipping any one bit changes the cell.
    """
    if 64 % segment_bits or segment_bits > 32:
        raise ValueError("segment_bits must be 1, 2, 4, 8, 16 or 32")
    points = fingerprints.select(
        "bits", _segment_counts("bits", segment_bits).alias("point")
    )
    left = _neighbouring_cells(points, (max_distance + 1) // 2, segment_bits).toDF(
        "cell", "a"
    )
    right = _neighbouring_cells(points, max_distance // 2, segment_bits).toDF(
        "cell", "b"
    )
    # The planner cannot estimate the explode fan-out, so force a sort-merge join over a broadcast.
    candidates = left.hint("merge").join(right, "cell")
    matches = candidates.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
    return matches.select("a", "b").distinct()


def _segment_counts(bits_col: str, segment_bits: int) -> Column:
    """Pack the per-segment popcounts into a bigint, each in unary in its segment's low bits.

    With this encoding, one step along an axis flips exactly one bit.
    """
    counts = {
        offset: f"bit_count(({bits_col} >>> {offset}) & {2**segment_bits - 1}L)"
        for offset in range(0, 64, segment_bits)
    }
    return F.expr(
        " | ".join(
            f"(((1L << {count}) - 1) << {offset})" for offset, count in counts.items()
        )
    )


def _neighbouring_cells(points: DataFrame, radius: int, segment_bits: int) -> DataFrame:
    """Explode each point to every ``cell`` within ``radius`` steps, keeping its fingerprint."""
    flips = [
        positions
        for n_flips in range(radius + 1)
        for positions in combinations(range(64), n_flips)
    ]
    masks_sql = ", ".join(
        f"{_to_signed_int64(sum(1 << bit for bit in positions))}L"
        for positions in flips
    )
    exploded = points.selectExpr("*", f"explode(array({masks_sql})) AS move")
    low_bits_mask = sum(1 << bit for bit in range(64) if (bit + 1) % segment_bits)
    is_unary = f"((cell >>> 1) & ~cell & {low_bits_mask}L) = 0"
    return exploded.selectExpr("point ^ move AS cell", "bits").filter(is_unary)


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _compute_simhash(text: bytes, shingle_size: int) -> bytes:
    hashes = map(
        xxhash.xxh64_intdigest, _shingles(text, shingle_size), repeat(HASH_SEED)
    )
    bit_weights = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        bit_weights += 2 * bit_counts - len(chunk)
    return np.packbits(bit_weights > 0).tobytes()


def _shingles(text: bytes, size: int) -> Iterator[bytes]:
    words = text.lower().split()
    shifted = [islice(words, start, None) for start in range(min(size, len(words)))]
    return map(b" ".join, zip(*shifted, strict=False))
