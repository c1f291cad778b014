"""Parse records and fields from CSV documents stored in a column.

Spark's CSV reader applies one header to all files and does not expose record positions. These
expressions preserve each document's header and record order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# A quote is special only at the start of a field, and a carriage return only before a line feed.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_csv_records(document: Column) -> Column:
    """Split a document into raw records, skipping empty lines and preserving quoted line breaks."""
    return regexp_extract_all(document, lit(_RECORD), 0)


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Empty fields become empty strings."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    pattern = f'(?s)^"({_QUOTED_CONTENT})"?(.*)'
    content = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    after_quote = regexp_extract(field, pattern, 2)
    return when(field.startswith('"'), concat(content, after_quote)).otherwise(field)
