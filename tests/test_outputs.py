"""Tests for job I/O: file contents, sort order, file size, quarantined rows and reruns."""

import hashlib
import itertools
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.building import (
    append_rows,
    read_csv_files,
    csv_text,
    make_fact,
    raw_row,
    make_sector_page,
)
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tillroll.jobs import JOBS
from tillroll.operators.facts import InvalidMeasureError
from tillroll.operators.totals import COUNTY_EXPORTS, STATE_EXPORTS
from tillroll.plans import charts, cleaning, collection, exports, ingest, pages_to_chart
from tillroll.plans.inputs import read_facts, read_sectors
from tillroll.sources.csv_files import read_csv


@pytest.fixture
def with_sectors(input_dir):
    entries = [("11", "Farms"), ("44-45", "Shops"), ("52", "Banks")]
    append_rows(input_dir, "sector_pages", [make_sector_page(1, *entries)])
    append_rows(
        input_dir, "sector_labels", [{"long_name": "Farms", "short_name": "agr., etc."}]
    )


def test_slices_respect_max_rows_and_round_trip(spark, input_dir, output_dir):
    # Synthetic data: all short combinations of characters that are edge cases for CSV.
    alphabet = ["", " ", '"', ",", "\n", "\r", "\\", "#", "\0", "\ufeff", "😀", "0"]
    texts = [None, *map("".join, itertools.product(alphabet, repeat=3))]
    fetched_at = datetime(2018, 3, 11, 2, 30, 0, 123456)
    rows = [
        raw_row(description=text, year_label=text, fetched_at=fetched_at)
        for text in texts
    ]
    append_rows(input_dir, "slice_rows", rows)

    ingest.write_bounded_slices(spark, input_dir, output_dir, max_rows=100)
    result_df = ingest.write_bounded_slices(spark, input_dir, output_dir, max_rows=1000)

    assert_same_table(
        result_df.drop("file_name").toArrow(), run_sql("FROM slice_rows", input_dir)
    )
    assert collect_sorted_rows(result_df.groupBy("file_name").count(), "count") == [
        (729,),
        (1000,),
    ]
    files = read_csv_files(f"{output_dir}/slices")
    assert [record[4] for file in files for record in file[1:]] == [
        text or "" for text in texts
    ]


def test_export_has_header_and_iso_dates(spark, input_dir, output_dir):
    append_rows(
        input_dir,
        "stored_facts",
        [make_fact(naics=11), make_fact(naics=21), make_fact(naics=None)],
    )
    exports.export_county_annual(spark, input_dir, output_dir)
    assert read_csv_files(f"{output_dir}/county_annual") == [
        [
            ["county_name", "date", "naics", "sales", "units"],
            ["Ash County", "2009-01-01", "32", "30", "3"],
        ]
    ]
    inferred_df = read_csv(spark, f"{output_dir}/county_annual", schema=None)
    assert [data_type for _, data_type in inferred_df.dtypes] == [
        "string",
        "date",
        *["int"] * 3,
    ]


def test_export_files_are_sorted_by_key(spark, awkward_dir, output_dir, as_if_large):
    exports.publish_totals(spark, awkward_dir, output_dir)
    for name in ("sector_quarterly", "sector_annual", "quarterly", "annual"):
        files = read_csv_files(f"{output_dir}/county_{name}")
        records = [record for file in files for record in file[1:]]
        assert len(files) > 1 and records == sorted(records)


@pytest.mark.parametrize("chosen", [STATE_EXPORTS, COUNTY_EXPORTS + STATE_EXPORTS])
def test_batched_exports_match_individual_exports(
    spark, input_dir, output_dir, with_sectors, as_if_large, chosen
):
    def read_records(subdir: str) -> list[list[str]]:
        files = read_csv_files(f"{output_dir}/{subdir}")
        return files[0][:1] + [record for file in files for record in file[1:]]

    key_values = {
        "county_name": ["Ash County", "Birch County", "", None],
        "datetyp": ["A", "Q", "M", None],
        "period_start": [date(2009, 1, 1), date(2010, 1, 1), None],
        "naics": [11, 44, 45, 77, None],
    }
    keys = itertools.product(*key_values.values())
    facts = [
        make_fact(**dict(zip(key_values, key)), sales=n - 50)
        for n, key in enumerate(keys)
    ]
    append_rows(input_dir, "stored_facts", facts * 2)
    facts_df = read_facts(spark, input_dir).withColumnRenamed("period_start", "date")
    exports.write_exports(
        facts_df, read_sectors(spark, input_dir), f"{output_dir}/together", chosen
    )
    for export in chosen:
        JOBS[f"export_{export.name}"](spark, input_dir, f"{output_dir}/alone")
        batched_records = read_records(f"together/{export.name}")
        assert len(batched_records) > 2 and batched_records == read_records(
            f"alone/{export.name}"
        )


def test_sorted_fact_files_are_ordered_by_line_number(
    spark, input_dir, output_dir, as_if_large
):
    append_rows(
        input_dir,
        "stored_facts",
        [make_fact()] * 290 + [make_fact(sales=n) for n in range(10)],
    )
    exports.export_sorted_facts(spark, input_dir, output_dir)
    files = read_csv_files(f"{output_dir}/sorted_facts")
    assert [int(record[0]) for file in files for record in file[1:]] == list(
        range(1, 301)
    )
    assert max(map(len, files)) < 150, "the copies of one row should not share one task"


def test_wide_export_has_one_column_per_label(
    spark, input_dir, output_dir, with_sectors
):
    facts = [
        make_fact(naics=44),
        make_fact(naics=45),
        make_fact(naics=11, sales=0, county_name="Birch County"),
    ]
    append_rows(input_dir, "stored_facts", facts)
    exports.export_wide_table(spark, input_dir, output_dir)
    assert read_csv_files(f"{output_dir}/wide") == [
        [
            ["year", "county", "Shops", "agr., etc."],
            ["01/01/09", "Ash County", "20", ""],
            ["01/01/09", "Birch County", "", "0"],
            ["01/01/09", "Statewide", "20", "0"],
        ]
    ]


def test_chart_from_wide_files_matches_pipeline_output(spark, sample_dir, output_dir):
    points_df = pages_to_chart.run_pages_to_chart(spark, sample_dir, output_dir)
    csv_points_df = charts.stack_chart_files(
        spark, sample_dir, csv_dir=f"{output_dir}/wide"
    )
    assert (
        collect_sorted_rows(csv_points_df, *points_df.columns)
        == collect_sorted_rows(points_df)
        != []
    )


def test_rerun_overwrites_exports(spark, input_dir, output_dir, with_sectors):
    for location_seq in (1, 2):
        append_rows(input_dir, "slice_rows", [raw_row(location_seq)])
        published_df = exports.publish_totals(spark, input_dir, output_dir)
    assert collect_sorted_rows(published_df, "detail", "sales") == [
        ("all", 20),
        ("sector", 20),
    ]


def test_export_does_not_overwrite_unrelated_files(spark, input_dir, output_dir):
    append_rows(input_dir, "stored_facts", [make_fact()])
    notes_path = Path(output_dir, "state_annual", "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError):
        exports.export_state_annual(spark, input_dir, output_dir)
    assert notes_path.read_text() == "keep"


def test_invalid_measures_are_quarantined_or_raise_in_strict_mode(
    spark, input_dir, output_dir, with_sectors
):
    anchor_row = raw_row(1, total_taxable="n/a", units=None)
    append_rows(input_dir, "slice_rows", [anchor_row, raw_row(2, location_name="Ives")])
    with pytest.raises(InvalidMeasureError, match="n/a"):
        cleaning.build_facts(spark, input_dir, output_dir, strict=True)
    assert not Path(output_dir).exists()

    facts_df = cleaning.build_facts(spark, input_dir, output_dir)
    assert collect_sorted_rows(facts_df, "location_name", "county_name") == [
        ("Ives", "Ash County")
    ]
    (rejected_row,) = spark.read.parquet(f"{output_dir}/rejected_rows").collect()
    assert rejected_row.total_taxable == "n/a"
    assert rejected_row.reason == "invalid total_taxable, invalid units"


def test_reads_slices_from_directory_in_natural_order(
    spark, input_dir, output_dir, tmp_path
):
    records_by_file = {
        "slice_2.csv": [
            ["location_id", "location_name"],
            ["0100", "Unincorporated Ash"],
            ["cut"],
        ],
        "slice_10.csv": [
            ["location_name", "", "location_id"],
            ["Ives,\r\nEast", "0", "0101"],
        ],
    }
    for name, records in records_by_file.items():
        (tmp_path / name).write_bytes(csv_text(records, "\r\n").encode())

    filled_df = cleaning.fill_counties_across_files(
        spark, input_dir, csv_dir=str(tmp_path)
    )
    assert collect_sorted_rows(filled_df) == [
        (1, 1, "0100", "Unincorporated Ash", "Ash"),
        (2, 1, "0101", "Ives,\r\nEast", "Ash"),
    ]
    ingest.compile_slice_files(spark, input_dir, output_dir, csv_dir=str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/ragged_records")) == [
        (1, 2, 2, 1, "cut")
    ]


def test_reads_chart_files_from_directory(spark, input_dir, tmp_path):
    (tmp_path / "old sheet.csv").write_text(
        "year,county,a,b.c,a,d\n01/01/95,Ash,10,,-3,5\n"
    )
    points_df = charts.stack_chart_files(spark, input_dir, csv_dir=str(tmp_path))
    assert collect_sorted_rows(points_df, "series_idx", "z", "y0", "y1") == [
        (0, "a", 0, 10),
        (1, "b.c", 10, 10),
        (2, "a", 10, 7),
        (3, "d", 7, 12),
    ]


def test_saved_pages_load_byte_for_byte(spark, tables_dir):
    expected_sql = " UNION ALL ".join(
        f"SELECT '{kind}' AS kind, page_id, strlen(html) AS n_bytes, sha256(html) AS sha256 "
        f"FROM {kind}_pages WHERE html <> ''"
        for kind in collection.PAGE_KINDS
    )
    loaded_df = collection.load_page_folder(spark, tables_dir)
    assert_same_table(loaded_df.toArrow(), run_sql(expected_sql, tables_dir))


def test_loads_existing_page_directory(spark, input_dir, tmp_path):
    content = "\ufeff<p>é\r\n\r</p>\n".encode()
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "7.html").write_bytes(content)
    loaded_df = collection.load_page_folder(spark, input_dir, page_dir=str(tmp_path))
    assert collect_sorted_rows(loaded_df) == [
        ("report", 7, len(content), hashlib.sha256(content).hexdigest())
    ]


def test_request_manifest_applies_parameters(spark, input_dir):
    form_html = "<option>Skip</option><option>01 2 - Ash</option><option>Skip</option>"
    append_rows(input_dir, "form_pages", [{"page_id": 1, "html": form_html}])
    manifest_df = collection.build_request_manifest(
        spark,
        input_dir,
        base_url="https://stats.example/r%20",
        years=[],
        extra_periods=["2020Q1", "2019AN"],
        levels=["2", "3"],
        first_pos=1,
        last_pos=1,
    )
    url_prefix = (
        "https://stats.example/r%20?Year=2020Q1,2019AN&Code1=11&Code2=99&Sumby=n"
    )
    assert collect_sorted_rows(manifest_df, "list_pos", "url") == [
        (list_pos, f"{url_prefix}{level}&SicNaics=2{location}&Format=HTML&TaxType=45")
        for list_pos, location in enumerate(["&Location=01 2", ""])
        for level in "23"
    ]
