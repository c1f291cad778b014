"""Helpers for building small test input tables. All locations, amounts and pages are synthetic."""

import csv
import io
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.tables import SCHEMAS, table_path

START = datetime(2018, 9, 12, 23, 50)
HEADER = ("Year", "NAICS", "Description", "Total Taxable", "Units")
ERROR_PAGE = "<h1>Runtime Error</h1>"
NO_RECORDS_PAGE = (
    "<p>That request does not appear to match any records in the database.</p>"
)


def append_rows(input_dir, table_name: str, rows: list[dict]) -> Path:
    """Append rows to a table as a single Parquet file. Missing columns default to null."""
    table_dir = Path(table_path(input_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir())):03}.parquet"
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return path


def table_row(*cells: str, tag: str = "td") -> str:
    return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>\n"


def data_row(
    amount: str = "$10", naics: str = "44", period: str = "2009 Annual"
) -> str:
    return table_row(period, naics, "Shops", amount, "3")


def make_report_html(
    *rows: str, name: str = "Unincorporated Ash County", header=HEADER
) -> str:
    return (
        f'<html><body>Location: <span id="MainContent_lblLoc">{name}</span>\n'
        f"<table>{table_row(*header, tag='th')}{''.join(rows)}</table></body></html>"
    )


def make_report_page(
    page_id: int, html: str | None, seconds: float = 0, code="0100", **columns
) -> dict:
    location_param = "" if code is None else f"&Location={code}"
    return {
        "page_id": page_id,
        "form_id": 1,
        "location_seq": 1,
        "url": f"https://stats.example/results?Year=2009AN&Sumby=n2{location_param}&Format=HTML",
        "fetched_at": START + timedelta(seconds=seconds),
        "html": html,
        **columns,
    }


def make_sector_page(page_id: int, *entries: tuple[str, ...]) -> dict:
    """Build a complete sector list page, padded to 20 entries with note rows."""
    rows = [("Code", "Title"), *entries, *[("Note", "")] * (20 - len(entries))]
    return {"page_id": page_id, "html": "".join(table_row(*row) for row in rows)}


def raw_row(location_seq: int = 1, row_pos: int = 0, **columns) -> dict:
    return {
        "location_seq": location_seq,
        "row_pos": row_pos,
        "year_label": "2009 Annual",
        "naics": "44",
        "total_taxable": "$10",
        "units": "1",
        "location_name": "Unincorporated Ash County",
        "location_id": "0100",
        "naicstyp": "2",
        "fetched_at": START,
        **columns,
    }


def make_fact(**columns) -> dict:
    return {
        "location_id": "0100",
        "location_name": "Unincorporated Ash County",
        "county_name": "Ash County",
        "datetyp": "A",
        "period_start": date(2009, 1, 1),
        "naics_typ": 2,
        "naics": 44,
        "sales": 10,
        "units": 1,
        "is_suppressed": False,
        "loaded_at": datetime(2010, 4, 1),
        **columns,
    }


def csv_text(records, line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def read_csv_files(directory) -> list[list[list[str]]]:
    """Parse each CSV file in a directory with ``csv.reader``, in filename order."""
    return [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in sorted(Path(directory).glob("*.csv"))
    ]


def get_file_mtimes(directory) -> dict[Path, int]:
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
