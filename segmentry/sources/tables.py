"""Source table schemas and helpers to load the tables by name."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.columns import nan_to_null
from segmentry.sources.footers import find_first_file_error

SCHEMAS = {
    "properties_2017": """
        id bigint, parcelid bigint, airconditioningtypeid bigint, architecturalstyletypeid bigint,
        basementsqft double, bathroomcnt double, bedroomcnt double, buildingclasstypeid bigint,
        buildingqualitytypeid bigint, calculatedbathnbr double, decktypeid bigint,
        finishedfloor1squarefeet double, calculatedfinishedsquarefeet double,
        finishedsquarefeet12 double, finishedsquarefeet13 double, finishedsquarefeet15 double,
        finishedsquarefeet50 double, finishedsquarefeet6 double, fips bigint, fireplacecnt double,
        fullbathcnt double, garagecarcnt double, garagetotalsqft double, hashottuborspa double,
        heatingorsystemtypeid bigint, latitude double, longitude double, lotsizesquarefeet double,
        poolcnt double, poolsizesum double, pooltypeid10 bigint, pooltypeid2 bigint,
        pooltypeid7 bigint, propertycountylandusecode string, propertylandusetypeid bigint,
        propertyzoningdesc string, rawcensustractandblock double, regionidcity bigint,
        regionidcounty bigint, regionidneighborhood bigint, regionidzip bigint, roomcnt double,
        storytypeid bigint, threequarterbathnbr double, typeconstructiontypeid bigint,
        unitcnt double, yardbuildingsqft17 double, yardbuildingsqft26 double, yearbuilt bigint,
        numberofstories double, fireplaceflag double, structuretaxvaluedollarcnt double,
        taxvaluedollarcnt double, assessmentyear bigint, landtaxvaluedollarcnt double,
        taxamount double, taxdelinquencyflag string, taxdelinquencyyear bigint,
        censustractandblock bigint
    """,
    "predictions_2017": "id bigint, parcelid bigint, logerror double, transactiondate date",
    "unique_properties": "parcelid bigint",
    "airconditioningtype": "airconditioningtypeid bigint, airconditioningdesc string",
    "heatingorsystemtype": "heatingorsystemtypeid bigint, heatingorsystemdesc string",
    "propertylandusetype": "propertylandusetypeid bigint, propertylandusedesc string",
    "structure_codes": "codelist string, typeid bigint, typedesc string",
    "mall_customers": """
        customer_id bigint, gender string, age bigint, annual_income bigint, spending_score bigint
    """,
    "restaurant_tips": """
        bill_id bigint, total_bill double, tip double, sex string, smoker string, day_name string,
        meal_time string, diners bigint
    """,
    "flowers": """
        flower_id bigint, sepal_length double, sepal_width double, petal_length double,
        petal_width double
    """,
    "period_csv": "line_id bigint, file_name string, line_text string",
}

# Lookup tables stored together in the structure_codes table.
STRUCTURE_LOOKUP_TABLES = [
    "architecturalstyle",
    "buildingclass",
    "story",
    "typeconstruction",
]

# Tables whose upstream producers write NaN for missing numeric values.
_NAN_AS_NULL_TABLES = {"restaurant_tips", "flowers"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, either a single Parquet file or a directory."""
    if name not in SCHEMAS:
        raise ValueError(f"Unknown table {name!r}; the tables are {', '.join(SCHEMAS)}")
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a source table with its declared schema, normalizing missing values to null.

    Every file's footer is validated first. Raises ``ValueError`` naming the file if one has an
    incompatible type, is missing a declared column (which would be read as null), or would be
    skipped by Spark because it is in a non-partition subdirectory or next to ``key=value``
    directories.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if error := find_first_file_error(df, path):
        raise ValueError(f"Table {name} {error}")
    return nan_to_null(df) if name in _NAN_AS_NULL_TABLES else df
