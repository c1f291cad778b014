"""Whole-file I/O for document folders: saved HTML pages, or CSV files with their own headers."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, regexp_replace, substr

from tillroll.operators.ordering import RangeWindow
from tillroll.sources.folders import Folder
from tillroll.sources.workspace import measured

# Settings for reading a folder of pages. Spark's default file open cost of 4 MB limits a task
# to 32 pages, so task startup takes longer than reading them.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}

_PAGE_PATH = r"([^/]+)/(-?[0-9]+)\.html\z"


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read matching UTF-8 files as ``path, text``, preserving line endings."""
    reader = spark.read.format("binaryFile")
    files = reader.options(pathGlobFilter=pattern, recursiveFileLookup=True).load(
        folder
    )
    return files.select("path", col("content").cast("string").alias("text"))


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each HTML file as ``file_name`` (relative to the folder), full ``path`` and ``html``."""
    file_name = substr(
        "path", lit(len(Folder(spark, folder).full_path.rstrip("/")) + 2)
    )
    files = read_files(spark, folder, "*.html")
    return files.select(file_name.alias("file_name"), "path", col("text").alias("html"))


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved pages as ``kind, page_id, path, html``.

    ``page_id`` is null unless the path matches ``KIND/PAGE_ID.html``.
    """
    return read_html_files(spark, folder).select(
        regexp_extract("file_name", _PAGE_PATH, 1).alias("kind"),
        regexp_extract("file_name", _PAGE_PATH, 2).try_cast("bigint").alias("page_id"),
        "path",
        "html",
    )


def save_page_folder(pages: DataFrame, folder: str) -> int:
    """Write each page with non-null ``html`` to ``KIND/PAGE_ID.html`` and return the file count.

    Executors write the files. Task retries are idempotent: same bytes, same paths.
    """
    uri = Folder(pages.sparkSession, folder).uri
    fs, root = FileSystem.from_uri(uri.replace("s3a://", "s3://"))
    fs.create_dir(root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in batch["kind"].unique().to_pylist():
                fs.create_dir(f"{root}/{kind}")
            for kind, page_id, content in zip(*batch.columns):
                with fs.open_output_stream(f"{root}/{kind}/{page_id}.html") as file:
                    file.write(content.as_buffer())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    documents = pages.filter(col("html").isNotNull()).select("kind", "page_id", "html")
    return (
        documents.mapInArrow(write_batches, "n_files bigint")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )


def read_csv_folder(spark: SparkSession, folder: str, number_column: str) -> DataFrame:
    """Read each CSV file as a ``csv_text`` row.

    Files are numbered from 1 in natural sort order, so ``slice_2`` precedes ``slice_10``.
    """
    files = read_files(spark, folder, "*.csv")
    window = RangeWindow(
        files.select("path"), order_by=[_natural_sort_key(col("path")), "path"]
    )
    file_numbers = window.select("path", (window.position() + 1).alias(number_column))
    return files.join(measured(file_numbers), "path", "left").select(
        number_column, col("text").alias("csv_text")
    )


def _natural_sort_key(name: Column) -> Column:
    """Build a natural sort key by zero-padding each number in the name to 20 digits."""
    padded = regexp_replace(name, "[0-9]+", "0" * 20 + "$0")
    return regexp_replace(padded, "0*([0-9]{20,})", "$1")
