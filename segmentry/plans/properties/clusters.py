"""Jobs that cluster properties and evaluate whether the clusters explain the pricing error."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.ml.clustering import GroupKMeans
from segmentry.ml.storage import load_model, save_model
from segmentry.operators.aggregates import (
    aggregate,
    group_mean,
    moment_exprs,
    pooled_mean_expr,
)
from segmentry.operators.clusters import inertia_expr, kmeans_assign, kmeans_by_group
from segmentry.operators.inference import anova_from_moments
from segmentry.operators.joins import join_summary
from segmentry.operators.kmeans import kmeans_fit
from segmentry.operators.missing import drop_incomplete
from segmentry.operators.outliers import iqr_filter
from segmentry.operators.scaling import minmax_scale_by_group, standard_scale
from segmentry.operators.splitting import IS_TRAIN
from segmentry.plans import job
from segmentry.plans.properties.acquire import latest_sales
from segmentry.plans.properties.domain import (
    COUNTIES,
    FLOOR_AREA,
    filter_known_counties,
    load_properties,
)
from segmentry.plans.properties.hypotheses import ERROR_MOMENT_NAMES
from segmentry.plans.properties.modelling import (
    FEATURES,
    build_features_from_sources,
    fit_matrix_encoder,
    model_matrix,
)
from segmentry.scratch import checkpoint, materialize, create_local_table
from segmentry.sources.parquet import resolve_output_dir, write_table

N_CLUSTERS = 5
LOCATION_AGE_SIZE_FEATURES = ["latitude", "longitude", "yearbuilt", FLOOR_AREA]

# Sentinel cluster ID for sales with a missing feature value.
UNLABELLED = -1


@job
def cluster_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the model matrix's training rows and assign clusters to all splits."""
    matrix = model_matrix(build_features_from_sources(spark, data_dir))
    model = kmeans_fit(matrix.filter(IS_TRAIN), FEATURES, N_CLUSTERS)
    return kmeans_assign(matrix, FEATURES, model.centres).drop(*FEATURES)


@job
def run_property_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run segmentation end to end and report how well the segments predict the pricing error.

    Overwrites ``property_centres`` (in model matrix units) and ``property_segments`` (unscaled
    sales with their ``cluster``). Preprocessing and centroids are fitted on training rows only.
    """
    features = build_features_from_sources(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    encoded = fit_matrix_encoder(features).transform(features, suffix="_scaled")
    scaled_columns = [f"{feature}_scaled" for feature in FEATURES]
    centres = kmeans_fit(encoded.filter(IS_TRAIN), scaled_columns, N_CLUSTERS).centres

    schema = ", ".join(["cluster int", *[f"{feature} double" for feature in FEATURES]])
    rows = [(cluster, *centre) for cluster, centre in enumerate(centres)]
    write_table(
        create_local_table(spark, rows, schema).coalesce(1),
        output_path,
        "property_centres",
    )
    labelled = (
        kmeans_assign(encoded, scaled_columns, centres)
        .drop(*scaled_columns)
        .fillna({"cluster": UNLABELLED})
    )
    return segment_report(
        write_table(labelled, output_path, "property_segments", ["split"])
    )


def segment_report(segments: DataFrame) -> DataFrame:
    """Profile each split's clusters and compare their pricing error predictions to a baseline.

    ``predicted_error`` is the cluster's training mean and ``baseline_error`` is the overall
    training mean. A cluster is predictive if ``rmse`` is below ``baseline_rmse`` on held-out data.
    """
    metrics = {
        "n_rows": "count(*)",
        "inertia": "sum(sq_distance)",
        "mean_age": "avg(age)",
        "mean_area": f"avg({FLOOR_AREA})",
        "mean_acres": "avg(acres)",
        "mean_latitude": "avg(latitude)",
        "mean_longitude": "avg(longitude)",
        "n_errors": "count(logerror)",
        "mean_logerror": "avg(logerror)",
    }
    agg_exprs = [f"{expr} AS {name}" for name, expr in metrics.items()]
    stats = materialize(
        aggregate(
            segments, ["split", "cluster"], [*agg_exprs, "var_pop(logerror) spread"]
        )
    )
    train = stats.filter(IS_TRAIN)
    baseline = train.selectExpr(
        f"{pooled_mean_expr('n_errors', 'mean_logerror')} AS baseline_error"
    )
    cluster_means = train.filter(f"cluster != {UNLABELLED}").selectExpr(
        "cluster", "mean_logerror learned"
    )
    predictions = join_summary(stats, baseline).join(cluster_means, "cluster", "left")
    return predictions.selectExpr(
        "split",
        "cluster",
        *metrics,
        "baseline_error",
        "coalesce(learned, baseline_error) AS predicted_error",
        "sqrt(spread + pow(mean_logerror - predicted_error, 2)) AS rmse",
        "sqrt(spread + pow(mean_logerror - baseline_error, 2)) AS baseline_rmse",
    )


@job
def county_property_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers, scale and cluster properties by location, age and size within each county."""
    features = LOCATION_AGE_SIZE_FEATURES
    properties = drop_incomplete(
        filter_known_counties(load_properties(spark, data_dir)).select(
            "id", "county", *features
        )
    )
    properties = iqr_filter(properties, features, k=6, by=["county"], tolerance=0)
    properties = minmax_scale_by_group(properties, features, ["county"])
    labelled = kmeans_by_group(
        properties, features, N_CLUSTERS, "county", list(COUNTIES.values())
    )
    return labelled.drop(*features)


@job
def segment_every_zip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = "regionidzip",
    k: int = 3,
) -> DataFrame:
    """Cluster properties by location, age and size within each ``group`` (zip code by default).

    Saves per-group scaling parameters and centroids as ``<group>_model``, then reloads it to assign
    clusters. Writes each cluster's size and means, in original units, to ``<group>_profiles``.
    """
    features = LOCATION_AGE_SIZE_FEATURES
    output_path = resolve_output_dir(spark, output_dir)
    columns = dict.fromkeys(["id", group, *features])
    properties = drop_incomplete(load_properties(spark, data_dir).select(*columns))
    model_path = f"{output_path}/{group}_model"
    save_model(
        spark,
        GroupKMeans(features=features, by=[group], k=k).fit(properties),
        model_path,
    )
    labelled = load_model(spark, model_path).transform(properties)
    write_table(
        group_mean(labelled, [group, "cluster"], features),
        output_path,
        f"{group}_profiles",
    )
    return labelled.select("id", group, "cluster", "sq_distance", "n_clusters")


@job
def cluster_error_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sales by location, age and size, then run a one-way ANOVA on the pricing error."""
    features = LOCATION_AGE_SIZE_FEATURES
    sales = checkpoint(
        drop_incomplete(latest_sales(spark, data_dir).select("logerror", *features))
    )
    scaled = standard_scale(sales, features)
    labelled = kmeans_assign(
        scaled, features, kmeans_fit(scaled, features, N_CLUSTERS).centres
    )
    agg_exprs = [*moment_exprs("logerror"), inertia_expr(features)]
    cluster_stats = materialize(aggregate(labelled, ["cluster"], agg_exprs))
    anova_result = anova_from_moments(cluster_stats).select("f_statistic", "p_value")
    return join_summary(
        cluster_stats.withColumnsRenamed(ERROR_MOMENT_NAMES), anova_result
    )
