"""Read row counts from Parquet footers without scanning the data."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_READER_THREADS = 16


def count_rows_per_split(df: DataFrame) -> list[int] | None:
    """Return the row count of each split of a Parquet scan, before filters are applied.

    Returns None if the DataFrame is not a Parquet scan or a footer is unreadable. The driver opens
    each file once, so the file count should be bounded, as it is in a streaming micro-batch.
    """
    splits = _get_split_byte_ranges(df)
    if splits is None:
        return None
    try:
        row_groups = _read_row_group_metadata(
            df.sparkSession, {path for split in splits for path, _ in split}
        )
    except Py4JJavaError:
        # Let Spark's own scan decide whether to skip the unreadable file or fail the job.
        return None
    # A row group belongs to the split whose byte range contains its midpoint.
    return [
        sum(
            n_rows
            for path, byte_range in split
            for midpoint, n_rows in row_groups[path]
            if midpoint in byte_range
        )
        for split in splits
    ]


def _get_split_byte_ranges(df: DataFrame) -> list[list[tuple[str, range]]] | None:
    """Return each split's file paths and byte ranges, or None if ``df`` is not a file scan."""
    # A micro-batch has no `inputFiles`, but it retains the partitions of its scan.
    splits = list(df._jdf.rdd().partitions())
    if any(split.getClass().getSimpleName() != "FilePartition" for split in splits):
        return None
    return [
        [
            (
                file.toPath().toString(),
                range(file.start(), file.start() + file.length()),
            )
            for file in split.files()
        ]
        for split in splits
    ]


def _read_row_group_metadata(
    spark: SparkSession, paths: set[str]
) -> dict[str, list[tuple[int, int]]]:
    """Return the midpoint byte offset and row count of each row group, keyed by file path."""
    parquet = spark._jvm.org.apache.parquet
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    input_file = parquet.hadoop.util.HadoopInputFile
    file_reader = parquet.hadoop.ParquetFileReader
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def read_footer(path: str) -> list[tuple[int, int]]:
        file = input_file.fromPath(hadoop_path(path), hadoop_conf)
        options = parquet.HadoopReadOptions.builder(hadoop_conf).build()
        with closing(file_reader.open(file, options)) as reader:
            return [
                (
                    group.getStartingPos() + group.getCompressedSize() // 2,
                    group.getRowCount(),
                )
                for group in reader.getRowGroups().toArray()
            ]

    with ThreadPoolExecutor(_READER_THREADS) as pool:
        return dict(zip(paths, pool.map(read_footer, paths)))
