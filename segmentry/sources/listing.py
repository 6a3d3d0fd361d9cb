"""List data files, parse their partition directories and resolve their paths for Arrow."""

import re
import sys
from urllib.parse import unquote, urlsplit

from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from segmentry.session import get_shuffle_partitions

# Pickle this module by value so tasks can run on executors without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Placeholder for a null partition value in a directory name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the URI of each ``file`` under a location, except hidden and empty files."""
    # The binaryFile source only lists files as long as its content column is not selected.
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr("_metadata.file_path AS file").coalesce(
        get_shuffle_partitions(spark)
    )


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted URIs of a DataFrame's data files, fetched from the JVM in one call."""
    wrap_array = (
        df.sparkSession._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
    )
    files = wrap_array(df._jdf.inputFiles()).mkString("\n")
    return sorted(
        file for file in files.split("\n") if re.search(r"/[^/_][^/]*$", file)
    )


def get_relative_folders(file: str, depth: int) -> list[str]:
    """Return the directory names between a base path of ``depth`` segments and a file under it."""
    return [unquote(name) for name in urlsplit(file).path.split("/")[1 + depth : -1]]


def parse_partition_values(file: str, depth: int) -> dict[str, str | None]:
    """Parse partition columns and values from the ``key=value`` directories in a file's path."""
    pairs = [
        name.split("=", 1) for name in get_relative_folders(file, depth) if "=" in name
    ]
    return {
        unquote(key): None if value == _NULL_PARTITION_VALUE else unquote(value)
        for key, value in pairs
    }


def resolve_arrow_path(file: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI, raising if the scheme is unsupported."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))
