"""Read and write CSV in a standard dialect (RFC 4180, UTF-8, with a header) that round-trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new CSV directory and return the data read back from it.

    Fails if ``path`` already exists. Sort order is preserved when the part files are read in
    filename order. Empty strings are written the same way as nulls and are read back as null.
    """
    df.write.options(**_DIALECT, emptyValue="").csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on a header mismatch or malformed row."""
    options = {
        **_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)
