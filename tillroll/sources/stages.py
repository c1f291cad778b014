"""Track the completed stages of a long-running job so that a rerun can resume."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tillroll.sources.folders import Folder

logger = logging.getLogger(__name__)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return str(files.agg(digest).first()[0])


class StageRunner:
    """Runs a job's stages sequentially, skipping those already completed for the same input."""

    def __init__(self, spark: SparkSession, folder: str, fingerprint: str):
        self._markers = Folder(spark, folder)
        self._finished = f"finished for input {fingerprint}"
        self._skipping = True

    def run(self, name: str, stage: Callable[[], object]) -> None:
        """Run a stage unless it and all preceding stages were already completed."""
        if self._skipping and self._markers.read(name) == self._finished:
            logger.info("stage %s is already finished", name)
            return
        self._skipping = False
        self._markers.write(name, "started")
        stage()
        self._markers.write(name, self._finished)
