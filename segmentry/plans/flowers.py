"""K-means clustering jobs for the flower measurements dataset."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.segments import Segmenter
from segmentry.operators.splitting import IS_TRAIN, assign_split
from segmentry.plans import job
from segmentry.sources.tables import load_table

SEPAL = ["sepal_length", "sepal_width"]
PETAL = ["petal_length", "petal_width"]
MEASUREMENTS = [*SEPAL, *PETAL]
N_CLUSTERS = 3
CANDIDATE_CLUSTER_COUNTS = range(1, 12)


@job
def cluster_flowers_by_sepal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three sepal clusters on the training set and assign every flower. Output is unscaled."""
    flowers = _split_flowers(spark, data_dir).select("flower_id", *SEPAL, "split")
    return Segmenter(flowers.filter(IS_TRAIN), SEPAL).fit(N_CLUSTERS).transform(flowers)


@job
def flower_sepal_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows by cluster and sepal size for the scatter plot."""
    segmenter = Segmenter(_split_flowers(spark, data_dir).filter(IS_TRAIN), SEPAL)
    return (
        segmenter.fit(N_CLUSTERS)
        .transform(segmenter.points)
        .select("cluster", *SEPAL, "n")
    )


@job
def sepal_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training set's sepal clusters, including petal columns not used in the fit."""
    train = _split_flowers(spark, data_dir).filter(IS_TRAIN)
    return Segmenter(train, SEPAL).fit(N_CLUSTERS).profile(train, also=PETAL)


@job
def flower_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters on all four training features and profile them in centimetres."""
    segmenter = Segmenter(
        _split_flowers(spark, data_dir).filter(IS_TRAIN), MEASUREMENTS
    )
    return segmenter.profile(segmenter.fit(N_CLUSTERS))


@job
def flower_elbow_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elbow curves for the sepal and full feature sets on complete training rows."""
    segmenter = Segmenter(
        _split_flowers(spark, data_dir).filter(IS_TRAIN), MEASUREMENTS
    )
    return segmenter.elbow(
        CANDIDATE_CLUSTER_COUNTS, {"sepal": SEPAL, "all": MEASUREMENTS}
    )


def _split_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    flowers = load_table(spark, data_dir, "flowers")
    return assign_split(flowers, "flower_id", seed=123, test=0.1, validate=0.1)
