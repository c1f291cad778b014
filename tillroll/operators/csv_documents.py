"""Parse DataFrames of CSV documents (``csv_text``), each with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    col,
    get,
    greatest,
    inline,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from tillroll.functions.amounts import DECIMAL_PATTERN, INTEGER_PATTERN
from tillroll.functions.arrays import index_of, drop_first
from tillroll.functions.csv_text import csv_fields, split_csv_records
from tillroll.operators.reports import REPORT_HEADERS

# Maps each slice file header to its raw column name.
SLICE_HEADERS = {
    **REPORT_HEADERS,
    "location_name": "location_name",
    "location_id": "location_id",
    "naicstyp": "naicstyp",
}

# Ordered narrowest to widest: each type can hold all values of the preceding types.
VALUE_TYPES = ("empty", "bigint", "double", "string")


def _split_header(files: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with its ``header`` fields and the text of all its ``records``."""
    return (
        files.withColumn("records", split_csv_records(col("csv_text")))
        .withColumn("header", csv_fields(get("records", 0)))
        .drop("csv_text")
    )


def _explode_records(documents: DataFrame) -> DataFrame:
    exploded = posexplode(drop_first(col("records"), 1)).alias("record_no", "record")
    return documents.select(*documents.drop("records").columns, exploded).withColumns(
        {"record_no": col("record_no") + 1, "fields": csv_fields(col("record"))}
    )


def parse_file_records(files: DataFrame) -> DataFrame:
    """Return ``header``, 1-based ``record_no``, ``record`` and ``fields`` for each data record."""
    return _explode_records(_split_header(files))


def parse_slice_records(files: DataFrame) -> DataFrame:
    """Parse slice files into records, mapping fields to the raw columns by header name.

    Missing columns and empty fields are null. ``is_whole`` is true if the record has as many
    fields as its header; otherwise ``record`` holds its raw text.
    """
    header, fields = col("header"), col("fields")
    field_indices = transform(
        lit(list(SLICE_HEADERS)), lambda name: index_of(header, name)
    )
    documents = _split_header(files).select(
        "slice_no",
        "records",
        field_indices.alias("places"),
        size(header).alias("n_expected"),
    )
    values = [
        nullif(get(fields, col("places")[i]), lit("")).alias(name)
        for i, name in enumerate(SLICE_HEADERS.values())
    ]
    is_well_formed = size(fields) == col("n_expected")
    parsed = struct(
        *values,
        is_well_formed.alias("is_whole"),
        size(fields).alias("n_fields"),
        when(~is_well_formed, col("record")).alias("record"),
    )
    # Unlike a projection, inline() blocks predicate pushdown, which would split each record again.
    return _explode_records(documents).select(
        "slice_no", "record_no", "n_expected", inline(array(parsed))
    )


def get_well_formed_records(records: DataFrame) -> DataFrame:
    """Return the well-formed records from `parse_slice_records` as raw rows."""
    return records.filter("is_whole").select(
        "slice_no", "record_no", *SLICE_HEADERS.values()
    )


def ragged_records(records: DataFrame) -> DataFrame:
    """Return the records from `parse_slice_records` with too few or too many fields."""
    ragged = records.filter(~col("is_whole"))
    return ragged.select("slice_no", "record_no", "n_expected", "n_fields", "record")


def infer_column_types(files: DataFrame) -> DataFrame:
    """Count the non-empty values and infer the narrowest type for each column of each file.

    Ragged records are ignored. A value with a leading zero, such as the code ``0100``, is a string.
    """
    header = col("header")
    stats = col("column.tally")

    def add_record(acc: Column, fields: Column) -> Column:
        updated = zip_with(acc, fields, _update_type_stats)
        return when(size(fields) == size(header), updated).otherwise(acc)

    column_stats = aggregate(
        transform(drop_first(col("records"), 1), csv_fields),
        array_repeat(_make_type_stats(lit(0).cast("bigint"), lit(0)), size(header)),
        add_record,
    )
    columns = arrays_zip(header.alias("name"), column_stats.alias("tally"))
    keys = files.drop("csv_text").columns
    return (
        _split_header(files)
        .select(*keys, posexplode(columns).alias("col_pos", "column"))
        .select(
            *keys,
            "col_pos",
            col("column.name").alias("column_name"),
            stats["n_values"].alias("n_values"),
            lit(list(VALUE_TYPES))[stats["type_rank"]].alias("inferred_type"),
        )
    )


def _make_type_stats(n_values: Column, type_rank: Column) -> Column:
    return struct(n_values.alias("n_values"), type_rank.alias("type_rank"))


def _update_type_stats(tally: Column, field: Column) -> Column:
    rank = tally["type_rank"]
    can_widen = rank < VALUE_TYPES.index("string")
    widened_rank = greatest(rank, when(can_widen, _infer_type_rank(trim(field))))
    return when(
        field != "", _make_type_stats(tally["n_values"] + 1, widened_rank)
    ).otherwise(tally)


def _infer_type_rank(text: Column) -> Column:
    rank = VALUE_TYPES.index
    return (
        when(text.rlike("^0[0-9]"), rank("string"))
        .when(text.rlike(INTEGER_PATTERN), rank("bigint"))
        .when(text.rlike(DECIMAL_PATTERN), rank("double"))
        .otherwise(rank("string"))
    )
