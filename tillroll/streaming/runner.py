"""Read input tables as streams and apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.session import session_settings
from tillroll.sources.folders import Folder
from tillroll.sources.store import TableStore
from tillroll.sources.tables import SCHEMAS, table_path

FILES_PER_BATCH = 1000

# Requests with nearby sequence numbers arrive together, so shard by range to co-locate them.
LOCATION_SHARD_EXPR = "location_seq div 256"


def read_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream using its declared schema.

    The table can be a single file, a directory or a partitioned directory.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxFilesPerTrigger=files_per_batch,
        # By default, Spark ignores files more than a week older than the newest file.
        maxFileAge="36500d",
    )
    path = table_path(input_dir, table_name)
    if Folder(spark, path).is_file():
        # Streaming a single file requires a glob pattern. Avoid the glob for directories, where
        # it would prevent partition discovery.
        path = table_path(input_dir, f"{{{table_name}}}")
    return reader.parquet(path).select(*StructType.fromDDL(SCHEMAS[table_name]).names)


def run_stream(
    stream: DataFrame,
    store_dir: str,
    apply_batch: Callable[[TableStore, DataFrame], None],
    poll_every: str | None,
    settings: Mapping[str, str] | None = None,
) -> TableStore:
    """Apply the stream to the store in ``store_dir`` with one commit per batch; return the store.

    By default, the query stops after processing all available files. With ``poll_every``, such as
    ``"1 minute"``, it polls for new files until it is stopped. ``settings`` are Spark config
    overrides for this query only.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, store_dir)
        if store.version == batch_id:
            apply_batch(store, batch)
            store.commit()
        elif store.version == batch_id + 1:
            # The previous run stopped right after committing this batch. Replay it to a no-op
            # sink so that only Spark's streaming state is updated.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the tables in {store_dir} do not belong to the checkpoint there"
            )

    trigger = {"processingTime": poll_every} if poll_every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_settings(stream.sparkSession, settings or {}):
        query = writer.option("checkpointLocation", f"{store_dir}/checkpoint").start()
    query.awaitTermination()
    return TableStore(stream.sparkSession, store_dir)
