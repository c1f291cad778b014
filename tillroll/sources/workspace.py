"""Storage for intermediate and final job results that tolerates executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillroll.session import session_settings
from tillroll.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_CLEANUP_THREADS = 16

logger = logging.getLogger(__name__)

# Materializes a DataFrame as a table and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillroll-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    )


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, freezing its rows, partitions and row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def measured(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder so that Spark has accurate size statistics.

    If the table is small, Spark can then broadcast it without first shuffling the other side of a
    join. Otherwise it uses a regular shuffle join.
    """
    return write_table(frame, resolve_output_folder(frame.sparkSession, None))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared folder and delete it recursively on exit."""
    folder = resolve_output_folder(spark, None)
    try:
        yield folder
    finally:
        scratch_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = scratch_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Most file systems delete a tree one file at a time, so delete subtrees in parallel.
        entries = fs.listStatus(scratch_path) if fs.exists(scratch_path) else []
        with ThreadPoolExecutor(_CLEANUP_THREADS) as pool:
            list(pool.map(lambda entry: fs.delete(entry.getPath(), True), entries))
        fs.delete(scratch_path, True)


@contextmanager
def scratch(
    spark: SparkSession, compression: str | None = None
) -> Iterator[Materializer]:
    """Yield a materializer like `measured` whose tables are deleted on exit."""
    with scratch_folder(spark) as folder:
        yield lambda frame: write_table(
            frame, f"{folder}/{uuid.uuid4().hex}", compression
        )


@contextmanager
def cached(frame: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost partitions are recomputed.

    With ``eager``, the cache is populated up front so that concurrent writes do not each compute
    the DataFrame. Sequential writes do not need this extra pass.
    """
    # By default a cached plan keeps all its shuffle partitions, however small they are.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(frame.sparkSession, coalesce_settings):
        frame.persist()
    try:
        if eager:
            frame.count()
        yield frame
    finally:
        frame.unpersist()


def create_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` is safe to replace.

    Raises FileExistsError if ``path`` holds something other than Spark output, or is an input of
    ``frame``, which Spark would delete before reading it.
    """
    target = Folder(frame.sparkSession, path)
    has_data = target.is_file() or target.has("*")
    if has_data and not target.has("{_SUCCESS,_temporary,part-*}"):
        raise FileExistsError(
            f"{path} holds files that Spark did not write; not replacing it"
        )
    if has_data and _reads_from(frame, target):
        raise FileExistsError(
            f"{path} is an input of the table to be written; not replacing it"
        )
    logger.info("writing %s", path)
    return frame.write.mode("overwrite")


def write_table(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    create_overwrite_writer(frame, path).parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _reads_from(frame: DataFrame, folder: Folder) -> bool:
    root = urlsplit(f"{folder.uri.rstrip('/')}/")
    input_uris = map(urlsplit, frame.inputFiles())
    return any(
        uri.netloc == root.netloc and uri.path.startswith(root.path)
        for uri in input_uris
    )
