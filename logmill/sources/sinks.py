"""JSON, CSV and Parquet sinks, and readers that load the exports back.

Writers refuse an existing target by default (``errorifexists``): an export
never silently replaces an earlier one.  Readers always take the schema, so
timestamps and wide integers come back typed instead of inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.context import new_run_dir

# CSV options that keep '' apart from NULL and keep every character: quotes
# are doubled rather than backslash-escaped and blanks are never trimmed.
CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\\N"}
CSV_WRITE_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# By default JSON keeps only milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write JSON lines, one object per row; NULL fields are left out."""
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def read_json_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every stored line as text in the column ``stored``, followed by the values it holds."""
    stored = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "stored")
    return stored.select("stored", F.from_json("stored", schema, JSON_OPTIONS).alias("row")).select("stored", "row.*")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", null_value: str = "\\N") -> str:
    """Write CSV with a header.  ``null_value`` marks NULL and must not occur as a value."""
    opts = dict(CSV_OPTIONS, nullValue=null_value, **CSV_WRITE_OPTIONS)
    df.write.mode(mode).options(**opts).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str, null_value: str = "\\N") -> DataFrame:
    opts = dict(CSV_OPTIONS, nullValue=null_value)
    return spark.read.schema(schema).options(**opts).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Persist a frame as Parquet; later jobs read it instead of recomputing its lineage."""
    df.write.mode(mode).parquet(path)
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the session's shared folder and return it as stored.

    Steps of an iteration start from it, so lineage stays short and a lost
    executor costs a re-read.
    """
    path = write_table(df, new_run_dir(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)
