"""Shared definitions for the property jobs: counties, cohort rules, bins and derived features."""

import math

from pyspark.sql import Column, DataFrame, SparkSession

from segmentry.functions.predicates import compare
from segmentry.functions.scalar import map_codes_to_labels
from segmentry.operators.columns import (
    numeric_columns,
    with_ratio_features,
    with_formulas,
)
from segmentry.operators.filters import filter_rules
from segmentry.sources.tables import load_table

STUDY_YEAR = 2017
SQUARE_FEET_PER_ACRE = 43560
COORDINATE_UNITS_PER_DEGREE = 1_000_000

FLOOR_AREA = "calculatedfinishedsquarefeet"

# County names by FIPS code.
COUNTIES = {6037: "Los Angeles", 6059: "Orange", 6111: "Ventura"}

# Land use codes for single-unit homes.
SINGLE_HOME_LAND_USES = [261, 263, 264, 266, 273, 275, 276, 279]

# Bin edges for plots; a bin excludes its lower edge and includes its upper.
BIN_EDGES = {
    "bedroomcnt": [0, 3, 9],
    "yearbuilt": [1940, 1960, 1980, 2000, 2020],
    FLOOR_AREA: [0, 4200, 10000],
}
BUILDING_PERIOD_EDGES = [-math.inf, *BIN_EDGES["yearbuilt"]]

# Ratio features, mapped to their (numerator, denominator) columns.
RATIOS = {
    "taxrate": ("taxamount", "taxvaluedollarcnt"),
    "structure_dollar_per_sqft": ("structuretaxvaluedollarcnt", FLOOR_AREA),
    "land_dollar_per_sqft": ("landtaxvaluedollarcnt", "lotsizesquarefeet"),
    "bed_bath_ratio": ("bedroomcnt", "bathroomcnt"),
}

# Range checks that a property record must pass to be considered plausible.
PLAUSIBLE_BOUNDS = [
    ("bathroomcnt", ">", 0),
    ("bathroomcnt", "<=", 7),
    ("bedroomcnt", ">", 0),
    ("bedroomcnt", "<=", 7),
    ("regionidzip", "<", 100000),
    ("acres", "<", 10),
    (FLOOR_AREA, "<", 7000),
    ("taxrate", "<", 0.05),
]


def load_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tax roll, with one row per parcel."""
    return load_table(spark, data_dir, "properties_2017")


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw transaction feed, including duplicate deliveries of the same sale."""
    return load_table(spark, data_dir, "predictions_2017")


def measure_columns(properties: DataFrame) -> list[str]:
    """Return the names of the tax roll's numeric non-key columns."""
    return numeric_columns(properties, exclude=["id", "parcelid"])


def with_county(properties: DataFrame) -> DataFrame:
    """Add ``county``, which is null for an unknown FIPS code."""
    return properties.withColumn("county", map_codes_to_labels("fips", COUNTIES))


def filter_known_counties(properties: DataFrame) -> DataFrame:
    """Keep rows with a known FIPS code and add the ``county`` column."""
    return with_county(properties.filter(properties.fips.isin(*COUNTIES)))


def single_home_rules(properties: DataFrame) -> dict[str, Column]:
    """Return single-unit home predicates, most reliable first. A null fails only its own rule."""
    land_use = properties.propertylandusetypeid
    return {
        "land_use": land_use.isNotNull() & land_use.isin(SINGLE_HOME_LAND_USES),
        "bedrooms": compare("bedroomcnt", ">", 0),
        "bathrooms": compare("bathroomcnt", ">", 0),
        "garage": compare("garagecarcnt", ">", 0),
        "rooms": compare("roomcnt", ">", 0),
        "one_unit": compare("unitcnt", "==", 1),
    }


def with_features(properties: DataFrame) -> DataFrame:
    """Convert coordinates to degrees and add ``age``, ``acres`` and the ``RATIOS`` features."""
    formulas = {
        "latitude": f"latitude / {COORDINATE_UNITS_PER_DEGREE}",
        "longitude": f"longitude / {COORDINATE_UNITS_PER_DEGREE}",
        "age": f"{STUDY_YEAR} - yearbuilt",
        "acres": f"lotsizesquarefeet / {SQUARE_FEET_PER_ACRE}",
    }
    return with_ratio_features(with_formulas(properties, formulas), RATIOS)


def filter_plausible(properties: DataFrame) -> DataFrame:
    """Filter the output of ``with_features`` to rows within all ``PLAUSIBLE_BOUNDS``."""
    return filter_rules(properties, [compare(*bound) for bound in PLAUSIBLE_BOUNDS])
