"""Per-group k-means for any number of groups, including heavily skewed group sizes.

Scaling parameters and centres stay in DataFrames; neither a group's rows nor a list of groups is
collected.

1. Deduplicate points into weighted points, and hash each group into blocks of bounded size.
2. Tree-reduce the blocks of each large group until a single block summarises it.
3. Pick the best of several restarts on each group's block. Most groups fit entirely in one block.
4. Refine the large groups' centres on all their points with Lloyd's algorithm until each
   converges. All groups share the join and aggregation in each iteration.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.predicates import all_finite
from segmentry.functions.sql_text import finite, quote
from segmentry.operators import point_blocks
from segmentry.operators.aggregates import aggregate
from segmentry.operators.columns import with_formulas
from segmentry.operators.duplicates import union_all
from segmentry.operators.joins import join_inner, join_lookups
from segmentry.operators.kmeans import MAX_ITERATIONS, SEED
from segmentry.operators.ordering import top_per_group
from segmentry.operators.scaling import standard_scale_measure
from segmentry.scratch import materialize, stage
from segmentry.session import get_shuffle_partitions

BLOCK_POINTS = 4096

# Number of condensed blocks merged into one at each level of the tree reduction.
FAN_IN = 16

# A group has converged when every centre is within this many standard deviations of its cluster mean.
CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class GroupSegmentation:
    """K-means models, one per row of ``groups``: ``by``, ``offsets``, ``spans`` and ``centres``."""

    features: Sequence[str]
    by: Sequence[str]
    groups: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        k: int,
        by: Sequence[str],
        standardise: bool = True,
        seed: int = SEED,
        block_points: int = BLOCK_POINTS,
    ) -> "GroupSegmentation":
        """Fit ``k`` centres to each group's complete rows, capped at its distinct point count.

        Features are standardised by the group's mean and population standard deviation; constant
        features become 0. The fit is independent of row order and of other groups.
        """
        if not by or not 1 <= k <= block_points // FAN_IN:
            raise ValueError(
                f"Give columns to group by, and k from 1 to block_points / {FAN_IN}"
            )
        keys = _indexed_names("_key", by)
        coord_cols = _indexed_names("_x", features)
        complete = df.filter(all_finite(features))
        projected = complete.selectExpr(*map(quote, by), *map(finite, features)).toDF(
            *keys, *coord_cols
        )
        weighted = stage(
            aggregate(projected, projected.columns, ["count(*) AS _weight"])
        )
        scales = materialize(
            _compute_group_scales(weighted, coord_cols, keys, standardise, block_points)
        )
        points = _scaled(join_inner(weighted, scales, keys), coord_cols, coord_cols)
        (max_blocks,) = scales.selectExpr("coalesce(max(_blocks), 1)").first()

        blocks = _reduce_to_single_block(
            points, coord_cols, keys, max_blocks, block_points, seed
        )
        schema = (
            f"{blocks.drop('_numbers').schema.toDDL()}, _centres array<array<double>>"
        )
        fitted = materialize(
            blocks.mapInArrow(partial(point_blocks.cluster_each, k, seed), schema)
        )
        if max_blocks > 1:
            initial_centres = fitted.join(scales.select(*keys, "_blocks"), keys)
            large_groups = stage(
                points.filter("_blocks > 1").select(
                    *keys, *coord_cols, "_weight", "_variance"
                )
            )
            refined = _refine_centres(
                large_groups,
                materialize(initial_centres.filter("_blocks > 1")),
                coord_cols,
                keys,
                k,
            )
            fitted = union_all(
                [initial_centres.filter("_blocks = 1").drop("_blocks"), *refined]
            )
        groups = scales.join(fitted, keys).select(
            *keys, "_offsets", "_spans", "_centres"
        )
        return cls(
            features, by, materialize(groups).toDF(*by, "offsets", "spans", "centres")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` (lowest index on ties), ``sq_distance`` and ``n_clusters``.

        The first two are null for rows with a missing or infinite feature, and all three are null
        for null or unseen groups. Rows with a hot group key are labelled without a shuffle.
        """
        temp_names = {name: f"_{name}" for name in ("offsets", "spans", "centres")}
        coord_cols = _indexed_names("_x", self.features)
        joined = join_lookups(
            df, [(self.groups.withColumnsRenamed(temp_names), self.by)]
        )
        labelled = _assign_nearest_centre(
            _scaled(joined, self.features, coord_cols), coord_cols
        )
        result = labelled.withColumn("n_clusters", F.array_size("_centres"))
        return result.drop(*coord_cols, *temp_names.values())


def _indexed_names(prefix: str, columns: Sequence[str]) -> list[str]:
    return [f"{prefix}{i}" for i in range(len(columns))]


def _compute_group_scales(
    weighted: DataFrame,
    coord_cols: Sequence[str],
    keys: list[str],
    standardise: bool,
    block_points: int,
) -> DataFrame:
    """Compute each group's scaling parameters, mean scaled ``_variance`` and ``_blocks`` count."""
    scale_exprs = [
        standard_scale_measure(x, "_weight") if standardise else "array(0D, 1D)"
        for x in coord_cols
    ]
    variances = ["1D" if standardise else f"var_pop({x})" for x in coord_cols]
    agg_exprs = [
        f"array({', '.join(f'({expr})[0]' for expr in scale_exprs)}) AS _offsets",
        f"array({', '.join(f'({expr})[1]' for expr in scale_exprs)}) AS _spans",
        f"({' + '.join(variances)}) / {len(coord_cols)} AS _variance",
        f"ceil(count(*) / {block_points}) AS _blocks",
    ]
    return aggregate(weighted, keys, agg_exprs)


def _scaled(
    df: DataFrame, columns: Sequence[str], coord_cols: Sequence[str]
) -> DataFrame:
    formulas = [
        f"({finite(c)} - _offsets[{i}]) / _spans[{i}]" for i, c in enumerate(columns)
    ]
    return with_formulas(df, dict(zip(coord_cols, formulas, strict=True)))


def _assign_nearest_centre(df: DataFrame, coord_cols: Sequence[str]) -> DataFrame:
    sq_distance = " + ".join(
        f"pow({x} - _centre[{i}], 2)" for i, x in enumerate(coord_cols)
    )
    with_distances = df.withColumn(
        "_distances", F.expr(f"transform(_centres, _centre -> {sq_distance})")
    )
    nearest = {
        "cluster": "int(array_position(_distances, array_min(_distances))) - 1",
        "sq_distance": "array_min(_distances)",
    }
    return with_formulas(with_distances, nearest).drop("_distances")


def _reduce_to_single_block(
    points: DataFrame,
    coord_cols: Sequence[str],
    keys: list[str],
    max_blocks: int,
    block_points: int,
    seed: int,
) -> DataFrame:
    """Reduce each group to roughly ``block_points`` or fewer weighted points in ``_numbers``."""
    block_keys = [*keys, "_blocks", "_block"]

    def aggregate_blocks(df: DataFrame, agg_expr: str) -> DataFrame:
        # Blocks are compute-heavy for their size, so their partitions must not be coalesced.
        repartitioned = df.repartition(
            get_shuffle_partitions(points.sparkSession), *block_keys
        )
        return repartitioned.groupBy(*block_keys).agg(F.expr(f"{agg_expr} AS _numbers"))

    # Hash in single precision so that rounding errors in scaling do not change block assignment.
    block_expr = f"pmod(xxhash64({seed}, {', '.join(f'float({x})' for x in coord_cols)}), _blocks)"
    points_expr = f"collect_list(array(double(_weight), {', '.join(coord_cols)}))"
    blocks = aggregate_blocks(
        points.withColumn("_block", F.expr(block_expr)), points_expr
    )
    finished = []
    condense = partial(point_blocks.condense_each, block_points // FAN_IN, seed)
    while max_blocks > 1:
        blocks = stage(blocks)
        max_blocks = math.ceil(max_blocks / FAN_IN)
        finished.append(blocks.filter("_blocks = 1"))
        condensed = blocks.filter("_blocks > 1").mapInArrow(condense, blocks.schema)
        parent_exprs = {
            "_block": f"_block div {FAN_IN}",
            "_blocks": f"ceil(_blocks / {FAN_IN})",
        }
        blocks = aggregate_blocks(
            with_formulas(condensed, parent_exprs), "flatten(collect_list(_numbers))"
        )
    return union_all([*finished, blocks]).drop("_blocks", "_block")


def _refine_centres(
    points: DataFrame,
    active_centres: DataFrame,
    coord_cols: Sequence[str],
    keys: list[str],
    k: int,
) -> list[DataFrame]:
    """Run Lloyd's algorithm and return the groups' ``_centres``, split by convergence iteration.

    A converged group keeps the centres from its last assignment step, so no cluster is empty.
    """
    point = f"array({', '.join(coord_cols)})"
    converged = []
    means = [f"sum(_weight * {x}) / sum(_weight)" for x in coord_cols]
    sq_shifts = [
        f"pow({mean} - first(_centres[cluster][{i}]), 2)"
        for i, mean in enumerate(means)
    ]
    cluster_aggs = [
        f"array({', '.join(means)}) AS _mean",
        f"{' + '.join(sq_shifts)} <= first(_variance) * {CONVERGENCE_TOLERANCE**2} AS _is_still",
    ]
    group_aggs = [
        "sort_array(collect_list(_mean)) AS _means",
        f"every(_is_still) AND count(*) = {k} AS _is_settled",
    ]
    for _ in range(MAX_ITERATIONS):
        labelled = _assign_nearest_centre(
            join_inner(points, active_centres, keys), coord_cols
        )
        updated = aggregate(
            aggregate(labelled, [*keys, "cluster"], cluster_aggs), keys, group_aggs
        )
        state = materialize(updated.join(active_centres, keys))
        converged.append(state.filter("_is_settled").select(*keys, "_centres"))
        active_centres = state.filter("NOT _is_settled").selectExpr(
            *keys, "_means AS _centres"
        )
        if active_centres.isEmpty():
            break
        if not active_centres.filter(f"size(_centres) < {k}").isEmpty():
            # Reseed an empty cluster with the group's point farthest from its assigned centre.
            farthest = top_per_group(
                labelled, keys, [F.desc("sq_distance"), *coord_cols], 1, "_place"
            )
            reseed_expr = f"slice(array_append(_centres, {point}), 1, {k}) AS _centres"
            candidates = active_centres.join(farthest.select(*keys, *coord_cols), keys)
            active_centres = materialize(candidates.selectExpr(*keys, reseed_expr))
    return [*converged, active_centres]
