"""Lossless reading and writing of CSV exports and slices."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.workspace import create_overwrite_writer

# RFC 4180 quoting and ISO dates. Spark's defaults would trim values and alter line breaks.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The writer truncates microseconds by default. The reader keeps them and is faster with no pattern.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str, max_rows: int | None = None) -> DataFrame:
    """Overwrite a folder of CSV files and return a DataFrame that reads it back.

    Each file has a header and at most ``max_rows`` rows. Nulls are written as empty fields and
    empty strings as ``""``.
    """
    writer = create_overwrite_writer(df, path).options(
        **_DIALECT, timestampNTZFormat=_TIMESTAMP_FORMAT
    )
    if max_rows is not None:
        if max_rows < 1:
            raise ValueError(f"max_rows must be positive, not {max_rows}")
        writer = writer.option("maxRecordsPerFile", max_rows)
    writer.csv(path)
    # Spark can write, but not read, columns whose names differ only in case.
    positional_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    return read_csv(df.sparkSession, path, positional_df.schema).toDF(*df.columns)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    """Read files written by `write_csv`, matching columns by position.

    Without a schema, Spark infers one in an extra pass and parses codes like ``0100`` as numbers.
    """
    # Spark maps an unquoted empty field to nullValue, then every nullValue to null. Using a
    # sentinel that appears in no file therefore preserves quoted empty strings.
    reader = spark.read.options(**_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.csv(path, schema=schema, inferSchema=schema is None)
