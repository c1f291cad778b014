"""Corpus table readers and pre- and post-processing steps shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.tables import ensure_min_partitions, table_path
from tillroll.sources.workspace import measured

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 << 20


def read_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text`` and any other columns."""
    return spark.read.parquet(table_path(input_dir, "documents"))


def read_labels(spark: SparkSession, input_dir: str, label_col: str) -> DataFrame:
    """Read one column of the ``labels`` table, returning ``doc_id`` and a ``label`` of 0 or 1."""
    labels = spark.read.parquet(table_path(input_dir, "labels"))
    return labels.select("doc_id", col(label_col).cast("int").alias("label"))


def read_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(input_dir, "embeddings"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at `MAX_BATCH_BYTES`, unless a limit is already set.

    Each task holds several copies of a batch off-heap. A text larger than the limit is still sent
    intact. The setting is left on the session because DataFrames are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def prepare_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Prepare ``doc_id``, ``text`` and any extra columns for Python workers.

    Ensures that the text is valid UTF-8 and that there are enough partitions to use every core.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = make_valid_utf8(text_or_empty()).alias("text")
    return ensure_min_partitions(
        docs.select(col("doc_id").cast("long"), text, *extra_cols)
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` for each id.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter(col("count") > 1).select(key)
    if duplicate_ids.count() == 0:
        return df
    duplicate_ids = broadcast_if_small(measured(duplicate_ids))
    row = struct("*")
    max_row = max_by(row, struct(col(content_col), to_json(row))).alias("row")
    deduplicated = (
        df.join(duplicate_ids, df[key] == duplicate_ids[key], "semi")
        .groupBy(key)
        .agg(max_row)
    )
    return exclude_ids(df, duplicate_ids, key).union(deduplicated.select("row.*"))


def exclude_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Anti-join ``df`` against ``ids``, preserving the column order."""
    return df.join(ids, df[key] == ids[key], "anti")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` has ``kept`` set to false in materialized ``decisions``."""
    return exclude_ids(
        docs, broadcast_if_small(decisions.filter(~col("kept")).select("doc_id"))
    )
