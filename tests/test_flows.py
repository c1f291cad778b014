"""Test chained jobs end to end, from CSV slices or saved pages through to charts."""

from datetime import date, datetime

from tests.building import (
    START,
    append_rows,
    read_csv_files,
    csv_text,
    data_row,
    raw_row,
    make_report_html,
    make_report_page,
    make_sector_page,
)
from tests.comparing import collect_sorted_rows
from tillroll.plans import charts, cleaning, collection, exports, flows

YEAR = date(2009, 1, 1)


def add_sectors(input_dir) -> None:
    append_rows(
        input_dir,
        "sector_pages",
        [make_sector_page(1, ("11", "Farms"), ("44", "Shops"))],
    )
    append_rows(input_dir, "sector_labels", [])


def read_data_records(csv_dir) -> list[list[str]]:
    return [record for file in read_csv_files(csv_dir) for record in file[1:]]


def test_csv_slices_to_county_chart(spark, input_dir, output_dir, tmp_path):
    header = ["Year", "NAICS", "Total Taxable", "Units", "location_name", "location_id"]
    slices = {
        "slice_2.csv": [
            ["2009 Annual", "11", "$5", "1", "Unincorporated Ash County", "0100"],
            ["2009 Annual", "44", "n/a", "1", "Unincorporated Birch County", "0200"],
            ["cut", "short"],
        ],
        "slice_10.csv": [
            ["2009 Annual", "11", "$1,000", "2", "Birchtown", "0201"],
            ["2009 Annual", "44", "$2,500,000,000", "4", "Birchtown", "0201"],
            ["2009 Quarter 2", "77", "$3", "1", "Birchtown", "0201"],
            ["2009 Annual", "44", "$9,000,000,000", "9", "State", "Statewide"],
        ],
    }
    (slice_dir := tmp_path / "slices").mkdir()
    for name, rows in slices.items():
        (slice_dir / name).write_text(csv_text([header, *rows]))
    add_sectors(input_dir)

    for _ in range(2):
        flows.run_slices_to_exports(
            spark, input_dir, output_dir, csv_dir=str(slice_dir)
        )
    assert read_data_records(f"{output_dir}/state_annual") == [
        ["2009-01-01", "2500001005", "7"]
    ]
    assert read_data_records(f"{output_dir}/state_quarterly") == [
        ["2009-04-01", "3", "1"]
    ]
    for table_name, record_key in [
        ("rejected_rows", (1, 2)),
        ("ragged_records", (1, 3)),
    ]:
        output_df = spark.read.parquet(f"{output_dir}/{table_name}")
        assert collect_sorted_rows(output_df, "slice_no", "record_no") == [record_key]

    wide_dir = f"{output_dir}/wide"
    county_filter = "county = 'Birch County'"
    bars_df = charts.geography_chart(
        spark, input_dir, geography="Birch County", csv_dir=wide_dir
    )
    assert collect_sorted_rows(bars_df, "x", "z", "y0", "y1") == [
        (YEAR, "Farms", 0, 1000),
        (YEAR, "Shops", 1000, 2_500_001_000),
    ]
    assert collect_sorted_rows(
        charts.list_geographies(spark, input_dir, csv_dir=wide_dir)
    ) == [
        ("Ash County", 1, 0),
        ("Birch County", 2, 1),
        ("Statewide", 3, 2),
    ]
    for job, column, expected in [
        (charts.chart_axes, "y_max_label", ["$2.500001B"]),
        (charts.label_segments, "in_billions", ["Farms $0B", "Shops $3B"]),
        (charts.nest_series, "points.y", [[1000], [2_500_000_000]]),
    ]:
        actual = collect_sorted_rows(
            job(spark, input_dir, csv_dir=wide_dir).filter(county_filter), column
        )
        assert [value for (value,) in actual] == expected

    chart_df = flows.run_wide_files_to_charts(
        spark, input_dir, wide_dir=wide_dir, geography="Birch County"
    )
    assert collect_sorted_rows(
        chart_df, "file_id", "menu_pos", "points", "y_max_label"
    ) == [
        (None, 1, [(YEAR, 1000, 0, "Farms $0B")], "$2.500001B"),
        (None, 1, [(YEAR, 2_500_000_000, 1000, "Shops $3B")], "$2.500001B"),
    ]


def test_saved_pages_to_state_totals(spark, input_dir, output_dir, tmp_path):
    pages = {
        "first try.html": make_report_html(data_row("$1"), data_row("$1")),
        "again.html": make_report_html(
            data_row("$7"), data_row(" D ", "11"), data_row("n/a")
        ),
        "stray.html": make_report_html(data_row("$100"), data_row("$100")),
    }
    url = make_report_page(1, None)["url"]
    request_log = [
        ["file_name", "page_id", "location_seq", "url", "fetched_at"],
        ["first try.html", 1, 1, url, "2018-09-01T10:00:00"],
        ["again.html", 2, 1, url, "2018-09-02T10:00:00"],
        ["lost.html", 3, 1, url, "2018-09-03T10:00:00"],
    ]
    (page_dir := tmp_path / "saved pages").mkdir()
    for name, text in (pages | {flows.REQUEST_LOG: csv_text(request_log)}).items():
        (page_dir / name).write_text(text)
    add_sectors(input_dir)

    facts_df = flows.run_saved_pages_to_store(
        spark, input_dir, output_dir, page_dir=str(page_dir)
    )
    assert collect_sorted_rows(
        facts_df, "county_name", "naics", "sales", "is_suppressed", "loaded_at"
    ) == [
        ("Ash County", 11, 0, True, datetime(2018, 9, 2, 10)),
        ("Ash County", 44, 7, False, datetime(2018, 9, 2, 10)),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/page_statuses"), "page_id", "status"
    ) == [
        (1, "loaded"),
        (2, "loaded"),
        (3, "malformed"),
    ]
    ((unlogged_path,),) = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/unlogged_files")
    )
    assert unlogged_path.endswith("saved pages/stray.html")
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected_rows"), "total_taxable"
    ) == [("n/a",)]
    assert read_data_records(f"{output_dir}/state_annual") == [["2009-01-01", "7", "6"]]
    assert collect_sorted_rows(exports.export_state_annual(spark, output_dir)) == [
        (YEAR, 7, 6)
    ]


def test_retains_duplicate_and_incomplete_log_entries(
    spark, input_dir, output_dir, tmp_path
):
    # The missing values and duplicates in this log are synthetic.
    url = make_report_page(1, None)["url"]
    fetched_at = "2018-09-01T10:00:00"
    request_log = [
        ["file_name", "page_id", "location_seq", "url", "fetched_at"],
        *[["twice.html", 1, 1, url, fetched_at]] * 2,
        [None, 2, 2, url, fetched_at],
        ["no id.html", None, 3, url, fetched_at],
        ["empty.html", 4, 4, url, fetched_at],
        ["older.html", 0, 1, url, fetched_at],
        ["state.html", 5, 5, None, None],
    ]
    html = make_report_html(data_row("$7"), data_row("n/a"))
    (page_dir := tmp_path / "pages").mkdir()
    for name in ("twice", "no id", "older", "state", "stray"):
        (page_dir / f"{name}.html").write_text(html)
    (page_dir / "empty.html").touch()
    (page_dir / flows.REQUEST_LOG).write_text(csv_text(request_log))
    add_sectors(input_dir)

    def read_output_rows(table_name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/{table_name}"), *columns
        )

    facts_df = flows.run_saved_pages_to_store(
        spark, input_dir, output_dir, page_dir=str(page_dir)
    )
    assert (
        collect_sorted_rows(facts_df, "county_name", "sales") == [("Ash County", 7)] * 2
    )
    assert read_output_rows(
        "page_statuses", "page_id", "file_name", "status", "n_rows"
    ) == [
        (None, "no id.html", "loaded", 2),
        (0, "older.html", "loaded", 2),
        *[(1, "twice.html", "loaded", 2)] * 2,
        (2, None, "malformed", 0),
        (4, "empty.html", "malformed", 0),
        (5, "state.html", "loaded", 2),
    ]
    assert len(read_output_rows("raw_rows")) == 10
    assert [
        path.rpartition("/")[2] for (path,) in read_output_rows("unlogged_files")
    ] == ["stray.html"]
    rejected_row = (
        1,
        1,
        1,
        "2009 Annual",
        "44",
        "n/a",
        "3",
        "Unincorporated Ash County",
        "0100",
        "2",
        datetime(2018, 9, 1, 10),
        "Ash County",
        "invalid total_taxable",
    )
    assert read_output_rows("rejected_rows") == [rejected_row] * 2


def test_stores_raw_rows_as_facts_for_downstream_jobs(spark, input_dir, output_dir):
    append_rows(
        input_dir, "slice_rows", [raw_row(), raw_row(row_pos=1, total_taxable="D")]
    )
    facts_df = cleaning.store_facts(spark, input_dir, output_dir)
    assert collect_sorted_rows(facts_df, "is_suppressed", "loaded_at") == [
        (False, START),
        (True, START),
    ]
    assert collect_sorted_rows(exports.export_state_annual(spark, output_dir)) == [
        (YEAR, 10, 2)
    ]


def test_skips_and_reports_misnamed_pages(spark, input_dir, output_dir, tmp_path):
    (tmp_path / "pages/form").mkdir(parents=True)
    for name in ("form/1.html", "form/Results.html", "2.html"):
        (tmp_path / "pages" / name).write_text("<p>")
    pages_df = collection.load_page_folder(
        spark, input_dir, output_dir, page_dir=f"{tmp_path}/pages"
    )
    assert collect_sorted_rows(pages_df, "kind", "page_id") == [("form", 1)]
    misnamed_files = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/misnamed_files")
    )
    assert [path.partition("/pages/")[2] for (path,) in misnamed_files] == [
        "2.html",
        "form/Results.html",
    ]


def test_county_totals_sum_to_state_totals(spark, sample_dir):
    for county_job, state_job in [
        (exports.export_county_annual, exports.export_state_annual),
        (exports.export_county_quarterly, exports.export_state_quarterly),
    ]:
        totals_df = county_job(spark, sample_dir).groupBy("date").sum("sales", "units")
        assert (
            collect_sorted_rows(totals_df)
            == collect_sorted_rows(state_job(spark, sample_dir))
            != []
        )
