"""Cosine nearest neighbour search using multiprobe cross-polytope LSH and exact reranking.

Each vector is hashed to one cell per table, and each query probes its most promising cells.
Candidates are scored exactly within each cell, keeping only the top k per query. Consecutive cells
share their leading axes and tend to be probed together, so they are grouped into a range bucket
(the ``district`` column) to which a query is shuffled only once. Skewed buckets are split into
tiles of bounded size, all of which are searched.

Both the corpus and the queries have ``vec_id`` and ``embedding`` columns. A row is dropped if its
id is null or its vector is null, empty or zero, or has a null or non-finite component. Shorter
vectors are zero-padded. Rows sharing an id are treated as one item, which takes the highest score
of its vectors and is never its own neighbour. Other columns are ignored, and empty input yields
empty output.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.cross_polytope import CrossPolytopeHash
from segmentry.operators.joins import join_lookups
from segmentry.operators.ordering import top_per_group
from segmentry.scratch import materialize, stage
from segmentry.session import get_shuffle_partitions

# Soft limits on the number of vectors and queries per tile.
TILE_VECTORS = 32_768
TILE_QUERIES = 16_384

_CELLS_PER_BATCH = 1 << 20
_SCORES_PER_CHUNK = 1 << 21
_PAIRS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_PAIRS_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    n_tables: int = 8,
    cell_vectors: int = 1024,
    target_recall: float = 0.98,
    tuning_rows: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks start at 1, scores are exact cosine similarities, and ties go to the smaller id. The hash
    is sized for about ``cell_vectors`` vectors per cell. The probe count per table is the smallest
    that reaches ``target_recall`` against brute force on a sample of ``tuning_rows`` corpus rows.
    Queries with fewer than ``k`` results fall back to brute force, so fewer are returned only if
    the corpus is too small.
    """
    items = _cap_duplicate_vectors(corpus, k)
    valid_queries = stage(_filter_valid_vectors(queries).distinct())
    n_items = items.count()
    dimensions = (
        items.unionByName(valid_queries).agg(F.max(F.size("embedding"))).first()[0] or 1
    )
    hasher = CrossPolytopeHash.draw(dimensions, n_tables, n_items / cell_vectors, seed)
    uniform_hash = F.shiftrightunsigned(F.xxhash64("vec_id", "embedding"), 11) / 2**53
    sample = (
        items.filter(uniform_hash * n_items < 2 * tuning_rows)
        .orderBy(uniform_hash)
        .limit(tuning_rows)
    )
    n_probes = _tune_probe_count(items, sample.toArrow(), hasher, k, target_recall)

    hashed_items = _with_cells(items, hasher, 1)
    hashed_queries = _with_cells(valid_queries, hasher, n_probes)
    results = stage(_search_cells(stage(hashed_items), stage(hashed_queries), k))
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = valid_queries.join(
        complete_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    if incomplete_queries.isEmpty():
        return results
    return results.join(complete_ids, "query_id", "left_semi").union(
        _brute_force_search(items, stage(incomplete_queries), k)
    )


def find_exact_neighbours(
    corpus: DataFrame, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Compute the ground truth for ``find_nearest_neighbours`` by blockwise brute-force search."""
    return _brute_force_search(
        _cap_duplicate_vectors(corpus, k),
        stage(_filter_valid_vectors(queries).distinct()),
        k,
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if the ground truth is empty."""
    missed = ground_truth.join(results, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(ground_truth.count(), 1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid.select(F.col("vec_id").cast("bigint"), "embedding")


def _cap_duplicate_vectors(corpus: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per vector. Duplicates tie, so the rest never reach the top k.

    Counting by hash first avoids shuffling vectors that have at most k + 1 copies.
    """
    valid = _filter_valid_vectors(corpus)
    with_digest = valid.withColumn("digest", F.xxhash64("embedding"))
    frequent_digests = stage(
        with_digest.groupBy("digest").count().filter(F.col("count") > k + 1)
    )
    with_counts = join_lookups(with_digest, [(frequent_digests, ["digest"])])
    infrequent = with_counts.filter("count IS NULL").select(valid.columns)
    duplicates = (
        with_counts.filter("count IS NOT NULL").select(valid.columns).distinct()
    )
    return stage(
        infrequent.union(
            top_per_group(duplicates, ["embedding"], ["vec_id"], k + 1).drop("place")
        )
    )


def _tune_probe_count(
    items: DataFrame,
    sample: pa.Table,
    hasher: CrossPolytopeHash,
    k: int,
    target_recall: float,
) -> int:
    """Return the smallest probe count per table that reaches ``target_recall`` on the sample."""

    def score_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_pairs = _top_k_pairs(pa.table(batch), sample, k)
            vectors = batch["embedding"].take(
                pc.index_in(top_pairs["vec_id"], batch["vec_id"])
            )
            yield from top_pairs.append_column("embedding", vectors).to_batches()

    vector_type = items.schema["embedding"].dataType.simpleString()
    scored = items.mapInArrow(score_sample, f"{_PAIRS_SCHEMA}, embedding {vector_type}")
    ground_truth = top_per_group(
        scored, ["query_id"], [F.desc("score"), "vec_id"], k
    ).toArrow()
    if not len(ground_truth):
        return 1
    query_indices = pc.index_in(
        ground_truth["query_id"], sample["vec_id"].combine_chunks()
    ).to_numpy()
    query_vectors = _unit_vectors(sample["embedding"])
    n_probes = 32
    neighbour_cells = hasher.cells(_unit_vectors(ground_truth["embedding"]))
    while True:
        recalls = 0
        for i in np.unique(query_indices):
            hits = (
                hasher.cells(query_vectors[[i]], n_probes)
                == neighbour_cells[query_indices == i]
            ).any(axis=1)
            recalls += np.maximum.accumulate(hits, axis=1).sum(axis=0) / len(
                ground_truth
            )
        if recalls[-1] >= target_recall or n_probes >= hasher.cells_per_table:
            return int((recalls < target_recall).sum()) + 1
        n_probes *= 4


def _with_cells(
    vectors: DataFrame, hasher: CrossPolytopeHash, n_probes: int
) -> DataFrame:
    """Add a ``cells`` column with each vector's top ``n_probes`` cells from every hash table."""
    batch_size = max(_CELLS_PER_BATCH // (hasher.tables * n_probes), 1)

    def hash_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pa.table(batch).to_batches(batch_size):
                cells = hasher.cells(_unit_vectors(rows["embedding"]), n_probes)
                yield rows.append_column(
                    "cells", pa.array(list(cells.reshape(len(rows), -1)))
                )

    output_template = vectors.withColumn("cells", F.lit(None).cast("array<bigint>"))
    return vectors.mapInArrow(hash_vectors, output_template.schema)


def _brute_force_search(items: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    return _search_cells(
        *[df.withColumn("cells", F.lit([0])) for df in (items, queries)], k
    )


def _search_cells(items: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` among the items that share at least one of its ``cells``."""
    assignments = items.select(F.explode("cells").alias("cell"))
    n_assignments, n_cells = assignments.agg(
        F.count("*"), F.count_distinct("cell")
    ).first()
    # Size a tile to at most half an average task, and an average bucket to half a tile.
    tile_vectors = min(
        TILE_VECTORS,
        n_assignments // (2 * get_shuffle_partitions(items.sparkSession)) + 1,
    )
    bucket_width = max(tile_vectors * n_cells // (2 * n_assignments + 1), 1)
    items = _bucket_by_cell_range(items, bucket_width)
    queries = _bucket_by_cell_range(queries, bucket_width)

    combined = items.withColumn("is_item", F.lit(True)).union(
        queries.selectExpr("*", "false")
    )
    slice_counts = combined.groupBy("district").agg(
        F.expr(f"ceil(count_if(is_item) / {tile_vectors}) AS item_slices"),
        F.expr(f"ceil(count_if(NOT is_item) / {TILE_QUERIES}) AS query_slices"),
    )
    skewed_buckets = materialize(slice_counts.filter("item_slices * query_slices > 1"))

    tile_keys = ["district", "item_slice", "query_slice"]
    item_tiles = _replicate_to_tiles(items, skewed_buckets, "item", "query").groupBy(
        *tile_keys
    )
    query_tiles = _replicate_to_tiles(queries, skewed_buckets, "query", "item").groupBy(
        *tile_keys
    )
    scored = item_tiles.cogroup(query_tiles).applyInArrow(
        lambda tile_items, tile_queries: _search_tile(tile_items, tile_queries, k),
        _PAIRS_SCHEMA,
    )
    pairs = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    top_pairs = top_per_group(pairs, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_pairs.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _bucket_by_cell_range(df: DataFrame, width: int) -> DataFrame:
    """Emit one row per vector and bucket of ``width`` consecutive cells, with its cells in range."""
    bucket_expr = f"explode(array_distinct(transform(cells, cell -> cell div {width}))) AS district"
    bucket_cells = F.expr(f"filter(cells, cell -> cell div {width} = district)")
    return df.selectExpr("*", bucket_expr).withColumn("cells", bucket_cells)


def _replicate_to_tiles(
    df: DataFrame, skewed_buckets: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Salt each row into one slice of ``side`` and replicate it to all slices of ``other_side``."""
    return join_lookups(df, [(skewed_buckets, ["district"])]).selectExpr(
        *df.columns,
        f"pmod(xxhash64(vec_id, embedding), coalesce({side}_slices, 1)) AS {side}_slice",
        f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1)) AS {other_side}_slice",
    )


def _search_tile(items: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` items for every cell it probes in the tile."""
    results = [_PAIRS_ARROW_SCHEMA.empty_table()]
    items_by_cell = dict(_group_by_cell(items))
    for cell, cell_queries in _group_by_cell(queries):
        if cell in items_by_cell:
            batches = cell_queries.to_batches(
                _SCORES_PER_CHUNK // len(items_by_cell[cell]) + 1
            )
            results += [
                _top_k_pairs(items_by_cell[cell], pa.table(batch), k)
                for batch in batches
            ]
    return pa.concat_tables(results)


def _group_by_cell(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    cells = table["cells"].combine_chunks()
    vectors = table.drop_columns("cells").combine_chunks()
    cell_ids = cells.flatten().to_numpy()
    row_indices = cells.value_parent_indices().to_numpy()
    for cell in np.unique(cell_ids):
        yield cell, vectors.take(row_indices[cell_ids == cell])


def _top_k_pairs(items: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` items by cosine similarity, excluding self-matches."""
    if not len(items) or not len(queries):
        return _PAIRS_ARROW_SCHEMA.empty_table()
    items = items.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _unit_vectors(queries["embedding"])
    item_vectors = _unit_vectors(items["embedding"])
    shared_dims = min(query_vectors.shape[1], item_vectors.shape[1])
    # Unlike matmul, einsum sums every pair in the same order, so equal vectors get equal scores.
    scores = np.einsum(
        "qd,id->qi", query_vectors[:, :shared_dims], item_vectors[:, :shared_dims]
    )
    item_ids, group_starts = np.unique(items["vec_id"].to_numpy(), return_index=True)
    if len(item_ids) < len(items):
        scores = np.maximum.reduceat(scores, group_starts, axis=1)
    scores[query_ids[:, None] == item_ids] = -np.inf

    pairs_by_rank, rows = [], np.arange(len(queries))
    for _ in range(min(k, len(item_ids))):
        best = scores.argmax(axis=1)
        pairs_by_rank.append(
            pa.table(
                [query_ids, item_ids[best], scores[rows, best]],
                schema=_PAIRS_ARROW_SCHEMA,
            )
        )
        scores[rows, best] = -np.inf
    pairs = pa.concat_tables(pairs_by_rank).combine_chunks()
    return pairs.filter(pc.is_finite(pairs["score"]))


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a float64 matrix with one zero-padded, L2-normalised row per vector."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(vectors)
    # Scaling by a power of two is exact, and prevents overflow when squaring extreme components.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
