"""Batch jobs.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write output
also accept ``output_dir`` and write each table to its own subdirectory; the default is a new
directory under ``spark.checkpoint.dir``. String comparisons are always exact, and rows are not
deduplicated unless a job documents otherwise.
"""
