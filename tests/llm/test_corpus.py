"""Test Arrow batch sizing for texts sent to the Python workers."""

import pyarrow as pa
from pyspark.sql.functions import col, rpad

from tests.comparing import collect_sorted_rows
from tillroll.llm.corpus import MAX_BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, prepare_texts
from tillroll.session import session_settings


def test_limits_batch_size_without_truncating_long_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    doc_count, text_length = 400, 200_000
    docs = spark.range(doc_count).select(
        col("id").alias("doc_id"),
        rpad(col("id").cast("string"), text_length, "x").alias("text"),
    )
    batch_sizes = [
        size
        for (size,) in collect_sorted_rows(
            prepare_texts(docs).mapInArrow(measure_batch_sizes, "size long")
        )
    ]
    assert (
        sum(batch_sizes) == doc_count * text_length
        and max(batch_sizes) <= MAX_BATCH_BYTES + text_length
    )


def test_preserves_configured_batch_size_limit(spark, no_docs):
    with session_settings(spark, {BATCH_BYTES_CONFIG_KEY: "1000000"}):
        prepare_texts(no_docs)
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "1000000"
