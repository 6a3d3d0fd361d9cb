"""Feature engineering on the full tax roll: derive, split, impute, encode and scale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.scalar import cast_int, round_values
from segmentry.functions.sql_text import quote
from segmentry.ml.encoding import OrdinalEncodingEstimator, OneHotEncodingEstimator
from segmentry.ml.storage import has_model, load_model, save_model
from segmentry.operators.columns import rename_columns
from segmentry.operators.encoding import one_hot, ordinal_encode, rank_encode
from segmentry.operators.filters import filter_not_null
from segmentry.operators.missing import fill_constant, impute
from segmentry.operators.profile import row_null_count
from segmentry.operators.scaling import (
    minmax_scale,
    minmax_scale_by_group,
    standard_scale,
)
from segmentry.operators.splitting import IS_TRAIN, assign_exact_split, assign_split
from segmentry.plans import job
from segmentry.plans.properties.domain import (
    FLOOR_AREA,
    RATIOS,
    filter_known_counties,
    load_properties,
    with_county,
    with_features,
)
from segmentry.scratch import checkpoint
from segmentry.sources.parquet import (
    resolve_output_dir,
    write_features_and_target,
    write_table,
)

# Short names for the amenity and encoded categorical columns in the assessed value model.
AMENITY_NAMES = {
    "hashottuborspa": "hottub_spa",
    "fireplacecnt": "fireplace",
    "garagecarcnt": "garage",
}
CATEGORY_CODE_NAMES = {
    "regionidzip": "zip_cc",
    "propertylandusetypeid": "useid_cc",
    "yearbuilt": "year_cc",
}

# Categorical columns whose cardinality grows with the tax roll.
HIGH_CARDINALITY_COLUMNS = ["censustractandblock", "propertyzoningdesc", "regionidzip"]


@job
def derive_property_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive county, coordinates in degrees, age, acreage and value/room ratios per property."""
    features = with_features(with_county(load_properties(spark, data_dir)))
    rounded_ratio = round_values("bed_bath_ratio", 2).alias("bed_bath_rounded")
    whole_baths = cast_int("bathroomcnt").alias("whole_baths")
    return features.select(
        "id",
        "county",
        "latitude",
        "longitude",
        "age",
        "acres",
        *RATIOS,
        rounded_ratio,
        whole_baths,
    )


@job
def exact_size_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign properties to reproducible random splits of exactly 56, 24 and 20 percent."""
    return assign_exact_split(
        load_properties(spark, data_dir).select("id"), "id", seed=123
    )


@job
def impute_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls with a constant or the training mean, median or mode; count fills per row."""
    median_columns = ["lotsizesquarefeet", "yearbuilt"]
    mode_columns = ["regionidzip", "propertycountylandusecode"]
    columns = ["poolcnt", "taxamount", *median_columns, *mode_columns]
    df = assign_split(
        load_properties(spark, data_dir).select("id", *columns), "id", seed=123
    )
    df = fill_constant(
        df.withColumn("n_gaps", row_null_count(df, columns)), {"poolcnt": 0}
    )
    train = checkpoint(
        df.filter(IS_TRAIN).select("taxamount", *median_columns, *mode_columns)
    )
    df = impute(
        df, mean=["taxamount"], median=median_columns, mode=mode_columns, fit_on=train
    )
    n_filled = df.n_gaps - row_null_count(df, columns)
    return df.select("id", "split", *columns, n_filled.alias("n_filled"))


@job
def ordinal_encode_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode high-cardinality columns with codes that are consistent across splits."""
    columns = [
        "propertycountylandusecode",
        "propertyzoningdesc",
        "regionidcity",
        "regionidzip",
        "yearbuilt",
    ]
    df = assign_split(
        load_properties(spark, data_dir).select("id", *columns), "id", seed=123
    )
    return ordinal_encode(df, columns, IS_TRAIN, suffix="_code").drop(*columns)


@job
def rank_encode_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode tax, assessed value and coordinates as dense ranks over the full tax roll."""
    columns = ["taxamount", "taxvaluedollarcnt", "latitude", "longitude"]
    df = load_properties(spark, data_dir).select("id", *columns)
    return rank_encode(df, columns, suffix="_rank").drop(*columns)


@job
def one_hot_land_use(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode land use as an array, and write the tax roll with a column per indicator."""
    properties = load_properties(spark, data_dir)
    land_use = "propertylandusetypeid"
    encoded = one_hot(properties, land_use, keep_source=True)
    write_table(
        encoded.drop(land_use),
        resolve_output_dir(spark, output_dir),
        "properties_one_hot",
    )
    indicators = F.array(*map(quote, encoded.columns[len(properties.columns) :]))
    return encoded.select(
        "id", land_use, indicators.cast("array<int>").alias("indicators")
    )


@job
def sparse_encode_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode census block, zoning and zip code into one sparse vector per property.

    The encoder is fitted on the training split with no cardinality limit, saved as
    ``one_hot_model`` and reloaded before use.
    """
    columns = HIGH_CARDINALITY_COLUMNS
    df = assign_split(
        load_properties(spark, data_dir).select("id", *columns), "id", seed=123
    )
    model_path = f"{resolve_output_dir(spark, output_dir)}/one_hot_model"
    save_model(
        spark,
        OneHotEncodingEstimator(columns=columns, fit_on=IS_TRAIN).fit(df),
        model_path,
    )
    return load_model(spark, model_path).transform(df).drop(*columns)


@job
def extend_stored_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode census block, zoning and zip code with codes that are stable across runs.

    The first run fits the ``code_book`` model on the training split. Every run appends unseen
    categories and saves the extended model as a new version.
    """
    columns = HIGH_CARDINALITY_COLUMNS
    model_path = f"{resolve_output_dir(spark, output_dir)}/code_book"
    df = assign_split(
        load_properties(spark, data_dir).select("id", *columns), "id", seed=123
    )
    if not has_model(spark, model_path):
        encoder = OrdinalEncodingEstimator(
            columns=columns, fit_on=IS_TRAIN, suffix="_code"
        )
        save_model(spark, encoder.fit(df), model_path)
    save_model(spark, load_model(spark, model_path).extended(df), model_path)
    return load_model(spark, model_path).transform(df).drop(*columns)


@job
def standard_scale_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise property measures using the training mean and standard deviation."""
    columns = [FLOOR_AREA, "taxvaluedollarcnt", "yearbuilt", "latitude", "poolcnt"]
    measures = load_properties(spark, data_dir).select("id", *columns)
    df = assign_split(measures, "id", seed=123, test=0.1, validate=0.1)
    return standard_scale(df, columns, IS_TRAIN, suffix="_z").drop(*columns)


@job
def minmax_scale_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale property measures using each county's training range."""
    columns = [
        FLOOR_AREA,
        "lotsizesquarefeet",
        "taxvaluedollarcnt",
        "yearbuilt",
        "buildingqualitytypeid",
    ]
    measures = filter_known_counties(load_properties(spark, data_dir)).select(
        "id", "county", *columns
    )
    df = assign_split(measures, "id", seed=13)
    scaled = minmax_scale_by_group(df, columns, ["county"], IS_TRAIN, suffix="_scaled")
    return scaled.drop(*columns)


@job
def prepare_tax_value_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build scaled features for the assessed value model, treating null amenities as absent.

    Also writes the features and target for each split.
    """
    target = "taxvaluedollarcnt"
    size_columns = ["bathroomcnt", "bedroomcnt", FLOOR_AREA]
    optional = ["fireplace", "garage", "hottub_spa", "lotsizesquarefeet", "poolcnt"]
    required = [
        target,
        *size_columns,
        *CATEGORY_CODE_NAMES,
        "taxamount",
        "fips",
        "latitude",
        "longitude",
    ]
    features = [*size_columns, *optional, *CATEGORY_CODE_NAMES.values()]

    df = rename_columns(load_properties(spark, data_dir), AMENITY_NAMES)
    df = fill_constant(
        df.select("id", *required, *optional), dict.fromkeys(optional, 0)
    )
    df = rank_encode(df, list(CATEGORY_CODE_NAMES), suffix="_cc")
    df = rename_columns(
        df, {f"{c}_cc": name for c, name in CATEGORY_CODE_NAMES.items()}
    )
    df = assign_split(filter_not_null(df, required), "id", seed=123)
    df = checkpoint(df.select("id", "split", target, *features))
    matrix = minmax_scale(df, features, IS_TRAIN)
    write_features_and_target(
        matrix, target, "id", resolve_output_dir(spark, output_dir), "tax_value"
    )
    return matrix
