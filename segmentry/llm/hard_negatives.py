"""Exact hard negative mining for contrastive training, with angular triangle inequality pruning.

Each vector is indexed with its norm and its angles to a few reference directions, and assigned to
the cell of the nearest one. A search returns an anchor's top-k rows within each score window.
Anchors are routed only to cells whose score bounds overlap a window, and only rows whose own bounds
also overlap are scored. Cells are split into tiles of bounded size. Each task holds one tile in
memory and streams the anchors against it, so neither side is ever collected or broadcast.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.angular_bounds import (
    CellBounds,
    compute_norms_and_angles,
    fit_reference_directions,
)
from segmentry.llm.score_tiles import Tile, to_padded_matrix
from segmentry.operators.ordering import top_per_group
from segmentry.scratch import stage
from segmentry.session import get_shuffle_partitions

# Target maximum number of vector components per tile.
TILE_COMPONENTS = 1 << 23

# Exclusive upper limit on norms, so that scores and their bounds fit in 64 bits.
MAX_NORM = 1 << 31

_MAX_SCORE = MAX_NORM**2
_INDEX_COLUMNS = ["vec_id", "label", "codes", "norm", "angles"]
_HITS_SCHEMA = "anchor bigint, window bigint, vec_id bigint, score bigint"


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent_of_positive: tuple[int, int] = (80, 100),
    scale: float = 256,
    references: int = 32,
    sample_rows: int = 4096,
) -> DataFrame:
    """Find each anchor's top same-label positives and the negatives that score just below them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Each component x is quantised to
    floor(scale * x), and a row's score is its integer inner product with the anchor. Rows are
    ranked by descending score, then ascending id. For each of an anchor's top ``n_positives``
    same-label rows, the result has the top ``n_negatives`` rows with a different label and a score
    within ``percent_of_positive`` (inclusive) of the positive's. The output columns are
    ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. A positive that scores below zero has no negatives. The ``references``
    directions are fitted on ``sample_rows`` rows; both parameters affect only performance.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter
    vectors, including empty ones, are zero-padded, and a scaled norm of ``MAX_NORM`` or more raises
    an error. Anchors are deduplicated. Candidates with duplicate rows or ids are not, but never
    match an anchor with the same id. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 <= percent_of_positive[0] <= percent_of_positive[1] <= 200:
        raise ValueError("percent_of_positive is a rising pair between 0 and 200")
    index = _Index.build(
        _quantise_vectors(vectors, is_anchor, scale), references, sample_rows
    )
    unique_anchors = (
        index.rows.filter("is_anchor")
        .select(*_INDEX_COLUMNS, "tile")
        .dropDuplicates(_INDEX_COLUMNS[:3])
    )
    anchors = stage(
        unique_anchors.withColumn("anchor", F.monotonically_increasing_id())
    )

    positives = stage(_find_positives(index, anchors, n_positives))
    windows = positives.groupBy("anchor").agg(
        _negative_score_windows(*percent_of_positive).alias("windows")
    )
    queries = anchors.join(windows, "anchor").selectExpr(
        *_INDEX_COLUMNS, "anchor", "windows.low AS lows", "windows.high AS highs"
    )
    negatives = index.search(index.route(queries), n_negatives, same_label=False)
    return negatives.join(positives, ["anchor", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    def quantise(x: Column) -> Column:
        # A clamped component is still large enough to fail the norm check.
        return F.floor(
            F.least(F.greatest(x * scale, F.lit(-MAX_NORM)), F.lit(MAX_NORM))
        )

    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    ).select(
        F.col("vec_id").cast("bigint"),
        "label",
        F.transform(F.col("embedding").cast("array<double>"), quantise).alias("codes"),
        is_anchor.alias("is_anchor"),
    )


def _find_positives(index: "_Index", anchors: DataFrame, k: int) -> DataFrame:
    """Find each anchor's top ``k`` positives, pruning by the k-th best score in its own tile."""

    def min_score_window(min_score: Column) -> dict[str, Column]:
        return {"lows": F.array(min_score), "highs": F.array(F.lit(_MAX_SCORE))}

    local_hits = index.search(
        anchors.withColumns(min_score_window(F.lit(-_MAX_SCORE))), k, same_label=True
    )
    kth_scores = local_hits.filter(F.col("rank") == k).select("anchor", "score")
    min_score = F.coalesce("score", F.lit(-_MAX_SCORE))
    queries = anchors.join(kth_scores, "anchor", "left").withColumns(
        min_score_window(min_score)
    )
    hits = index.search(index.route(queries.drop("score", "tile")), k, same_label=True)
    return hits.selectExpr(
        "anchor",
        "rank - 1 AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    ).join(anchors.selectExpr("anchor", "vec_id AS anchor_id"), "anchor")


def _negative_score_windows(low_percent: int, high_percent: int) -> Column:
    """Collect the score range for negatives of each of an anchor's positives, in rank order."""
    one_percent = F.col("positive_score").cast("decimal(19, 0)") / 100
    low = F.ceil(one_percent * low_percent)
    high = F.floor(one_percent * high_percent)
    bounds = low.cast("bigint").alias("low"), high.cast("bigint").alias("high")
    return F.sort_array(F.collect_list(F.struct("window", *bounds)))


@dataclass(frozen=True)
class _Index:
    """Indexed rows with their ``tile``, and each non-empty cell's bounds keyed by tile range."""

    rows: DataFrame
    cells: Mapping[range, CellBounds]
    dimensions: int

    @classmethod
    def build(
        cls, quantised: DataFrame, n_references: int, sample_rows: int
    ) -> "_Index":
        n_rows, max_length = quantised.agg(F.count("*"), F.max(F.size("codes"))).first()
        dimensions = max_length or 1
        sample_key = F.shiftrightunsigned(F.xxhash64("vec_id"), 11) / 2**53
        sample = (
            quantised.filter(sample_key * n_rows < 2 * sample_rows)
            .orderBy(sample_key)
            .limit(sample_rows)
        )
        sample_matrix = to_padded_matrix(
            sample.toArrow()["codes"].combine_chunks(), dimensions
        )
        references = fit_reference_directions(sample_matrix, n_references)

        schema = (
            f"{quantised.schema.toDDL()}, norm double, angles array<float>, cell bigint"
        )
        with_angles = quantised.mapInArrow(
            partial(_add_norms_and_angles, references), schema
        )
        staged = stage(
            with_angles.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
        )
        angles = [F.col("angles")[i] for i in range(len(references))]
        bound_aggs = [
            F.min("norm"),
            F.max("norm"),
            *[F.array(*map(f, angles)) for f in (F.min, F.max)],
        ]
        cell_stats = sorted(
            staged.groupBy("cell").agg(F.count("*"), *bound_aggs).collect()
        )

        rows_per_partition = n_rows / get_shuffle_partitions(staged.sparkSession)
        rows_per_tile = max(1, min(rows_per_partition, TILE_COMPONENTS / dimensions))
        cells = {}
        tile = F.when(F.lit(False), 0)
        first_tile = 0
        for cell_id, size, min_norm, max_norm, *angle_ranges in cell_stats:
            if max_norm >= MAX_NORM:
                raise ValueError("Scores would not fit in 64 bits; use a smaller scale")
            tiles = range(first_tile, first_tile + math.ceil(size / rows_per_tile))
            cells[tiles] = CellBounds(min_norm, max_norm, *map(np.array, angle_ranges))
            tile = tile.when(
                F.col("cell") == cell_id, first_tile + F.pmod("draw", len(tiles))
            )
            first_tile = tiles.stop
        return cls(staged.withColumn("tile", tile.cast("int")), cells, dimensions)

    def route(self, queries: DataFrame) -> DataFrame:
        """Replicate each anchor to every ``tile`` of the cells that overlap one of its windows."""
        schema = f"{queries.schema.toDDL()}, first_tile int, last_tile int"
        routed = queries.mapInArrow(
            partial(_find_overlapping_cells, self.cells), schema
        )
        return routed.selectExpr(
            *queries.columns, "explode(sequence(first_tile, last_tile)) tile"
        )

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per ``anchor`` and ``window`` from the queried tiles.

        Window i spans ``lows[i]`` to ``highs[i]``. Each task emits only its tile's top ``k``.
        """
        combined = self.rows.select(*_INDEX_COLUMNS, "tile").unionByName(
            queries, allowMissingColumns=True
        )
        tiles = combined.repartitionById(sum(map(len, self.cells)) or 1, "tile")
        search_partition = partial(_search_tile, self.dimensions, k, same_label)
        hits = tiles.sortWithinPartitions(F.asc_nulls_first("anchor")).mapInArrow(
            search_partition, _HITS_SCHEMA
        )
        return top_per_group(
            hits, ["anchor", "window"], [F.desc("score"), "vec_id"], k, "rank"
        )


def _add_norms_and_angles(
    references: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        norms, angles = compute_norms_and_angles(
            to_padded_matrix(batch["codes"], references.shape[1]), references
        )
        angle_lists = pa.ListArray.from_arrays(
            range(0, angles.size + 1, len(references)), angles.ravel()
        )
        columns = [*batch.columns, norms, angle_lists, angles.argmin(axis=1)]
        yield pa.record_batch(columns, [*batch.schema.names, "norm", "angles", "cell"])


def _find_overlapping_cells(
    cells: Mapping[range, CellBounds], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        norms = batch["norm"].to_numpy()
        angles = to_padded_matrix(batch["angles"])
        row_indices = batch["lows"].value_parent_indices().to_numpy()
        lows, highs = (batch[name].flatten().to_numpy() for name in ("lows", "highs"))
        for tiles, cell in cells.items():
            min_scores, max_scores = cell.score_bounds(norms, angles)
            overlaps = np.maximum(min_scores[row_indices], lows) <= np.minimum(
                max_scores[row_indices], highs
            )
            matched = batch.take(np.unique(row_indices[overlaps]))
            tile_bounds = [
                np.full(len(matched), tile, np.int32) for tile in (tiles[0], tiles[-1])
            ]
            names = [*matched.schema.names, "first_tile", "last_tile"]
            yield pa.record_batch([*matched.columns, *tile_bounds], names)


def _search_tile(
    dimensions: int, k: int, same_label: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search one tile. Its index rows, which have a null ``anchor``, must precede the queries."""
    index_batches, tile = [], None
    for batch in batches:
        if n_index_rows := batch["anchor"].null_count:
            index_batches.append(batch[:n_index_rows])
        if index_batches and n_index_rows < len(batch):
            tile = tile or Tile(pa.concat_batches(index_batches), dimensions)
            yield tile.answer(batch[n_index_rows:], k, same_label)
