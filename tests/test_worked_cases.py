"""Test small cases against hand-computed results, independent of the jobs' reference SQL."""

from datetime import date, datetime

import pytest

from tests.building import (
    ERROR_PAGE,
    append_rows,
    data_row,
    make_fact,
    raw_row,
    make_report_html,
    make_report_page,
    make_sector_page,
)
from tests.comparing import collect_sorted_rows
from tillroll.plans import audits, charts, comparisons, exports, modelling, revisions

YEAR = date(2009, 1, 1)


def make_loaded_fact(year: int, sales: int, **overrides) -> dict:
    return make_fact(loaded_at=datetime(year, 4, 1), sales=sales, **overrides)


def test_withheld_sales_are_allocated_per_run(spark, input_dir):
    reports = [
        ("Unincorporated Ash County", "$100", "5"),
        ("Ashton", "D", "1"),
        ("Unincorporated Birch County", "D", "3"),
        ("Statewide", "$140", "9"),
        ("Unincorporated Cedar County", "$500", "5"),
        ("Cedarville", "D", "D"),
        ("Cedar Falls", "n/a", "2"),
        ("Statewide", "$1,500", "9"),
        ("Unincorporated Dogwood County", "D", "1"),
    ]
    rows = [
        raw_row(
            seq, location_name=name, location_id=name, total_taxable=amount, units=units
        )
        for seq, (name, amount, units) in enumerate(reports)
    ]
    append_rows(input_dir, "slice_rows", rows + rows[:2])
    columns = "location_seq", "county_name", "run_seq", "allocated_sales", "n_lost_rows"
    # Each run sums to its statewide total: 100 + 10 + 30 = 140 and 500 + 1000 = 1500.
    assert collect_sorted_rows(
        audits.allocate_withheld_sales(spark, input_dir), *columns
    ) == [
        (1, "Ash County", 3, 10, 0),
        (2, "Birch County", 3, 30, 0),
        (5, "Cedar County", 7, 1000, 1),
        (8, "Dogwood County", None, None, None),
    ]


def test_current_totals_deduplicate_facts(spark, input_dir, output_dir):
    append_rows(input_dir, "sector_pages", [make_sector_page(1, ("44", "Shops"))])
    append_rows(input_dir, "sector_labels", [])
    other_facts = [
        make_fact(location_id="0101", sales=5),
        make_fact(naics=77, sales=2),
        make_fact(naics=None, sales=900),
    ]
    append_rows(
        input_dir,
        "stored_facts",
        [make_loaded_fact(2010, 10), *[make_loaded_fact(2011, 30)] * 2, *other_facts],
    )
    totals = exports.publish_current_totals(spark, input_dir, output_dir)
    assert collect_sorted_rows(totals, "detail", "naics", "sales") == [
        ("all", None, 37),
        ("sector", 44, 35),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rows_without_sector"), "sales"
    ) == [(900,)]


def test_finds_county_name_variants(spark, input_dir):
    names = ["Ash County", "Ash County", "ASH COUNTY", "Ash County ", "Birch County"]
    append_rows(
        input_dir, "stored_facts", [make_fact(county_name=name) for name in names]
    )
    assert collect_sorted_rows(audits.find_county_name_variants(spark, input_dir)) == [
        ("ASH COUNTY", "Ash County", 1, 10),
        ("Ash County ", "Ash County", 1, 10),
    ]


def test_reconciles_sheet_with_statewide_row(spark, input_dir):
    lines = [
        ("Statewide", "100"),
        ("Ash", "30"),
        ("Birch", " 4e1"),
        ("Cedar", "n/a"),
        (None, "7"),
    ]
    rows = [
        {"line_no": n, "year_text": "01/01/99", "county": county, "shops": cell}
        for n, (county, cell) in enumerate(lines)
    ]
    append_rows(input_dir, "wide_rows", rows)
    shops = charts.reconcile_sheet_totals(spark, input_dir).filter("z = 'shops'")
    assert collect_sorted_rows(shops) == [
        (date(1999, 1, 1), 18, "shops", 100, 70, 30, 1)
    ]


def test_reverted_value_creates_new_version(spark, input_dir):
    loads = [
        make_loaded_fact(2010, 10),
        make_loaded_fact(2011, 10),
        make_loaded_fact(2012, 25),
        make_loaded_fact(2013, 10),
    ]
    append_rows(
        input_dir, "stored_facts", [*loads, make_loaded_fact(2011, 1, naics=11)]
    )
    history = revisions.figure_history(spark, input_dir).filter("naics = 44")
    assert collect_sorted_rows(
        history, "version_no", "sales", "valid_from", "valid_to"
    ) == [
        (1, 10, datetime(2010, 4, 1), datetime(2012, 4, 1)),
        (2, 25, datetime(2012, 4, 1), datetime(2013, 4, 1)),
        (3, 10, datetime(2013, 4, 1), None),
    ]
    as_of_totals = revisions.state_totals_as_of(
        spark, input_dir, first_year=2010, last_year=2014
    )
    assert collect_sorted_rows(as_of_totals, "as_of", "n_figures", "sales") == [
        (date(2011, 1, 1), 1, 10),
        (date(2012, 1, 1), 2, 11),
        (date(2013, 1, 1), 2, 26),
        (date(2014, 1, 1), 2, 11),
    ]


@pytest.mark.parametrize("planned", ["spark", "as_if_large"])
def test_detects_changes_in_refetched_reports(spark, input_dir, request, planned):
    request.getfixturevalue(planned)
    old_html = make_report_html(
        data_row("$1", "11"), data_row("$2", "22"), data_row("$3", "33")
    )
    new_html = make_report_html(
        data_row("<b>$1</b>", "11"), data_row("$5", "22"), data_row("$4", "44")
    )
    pages = [
        make_report_page(n, html, n)
        for n, html in enumerate([old_html, ERROR_PAGE, new_html, new_html])
    ]
    append_rows(
        input_dir,
        "report_pages",
        [*pages, make_report_page(9, old_html, location_seq=2)],
    )
    changes = revisions.compare_refetched_reports(spark, input_dir)
    columns = (
        "previous_page_id",
        "page_id",
        "naics",
        "change",
        "old_taxable",
        "new_taxable",
    )
    assert collect_sorted_rows(changes, *columns) == [
        (0, 2, "22", "revised", "$2", "$5"),
        (0, 2, "33", "removed", "$3", None),
        (0, 2, "44", "added", None, "$4"),
    ]


def test_finds_misassigned_location_when_county_report_fails(spark, input_dir):
    names = [
        "Unincorporated Ash County",
        "Ashton",
        "Unincorporated Birch County",
        "Birchtown",
    ]
    options = ["other"] * 68 + [f"000{n} - {name}" for n, name in enumerate(names)]
    form = "".join(f"<option>{option}</option>" for option in options)
    append_rows(input_dir, "form_pages", [{"page_id": 1, "html": form}])
    reports = [make_report_html(data_row(), data_row(), name=name) for name in names]
    reports[2] = ERROR_PAGE
    pages = [
        make_report_page(n, html, code=f"000{n}", location_seq=n)
        for n, html in enumerate(reports)
    ]
    append_rows(input_dir, "report_pages", pages)
    assert collect_sorted_rows(audits.find_misassigned_locations(spark, input_dir)) == [
        (3, "0003", "Birch County", "Ash County")
    ]


def test_tracks_county_rank_changes(spark, input_dir):
    sales = {
        2009: {"Ash": 60, "Birch": 30, "Cedar": 10},
        2010: {"Ash": 25, "Birch": 25, "Cedar": 50},
    }
    facts = [
        make_fact(county_name=county, period_start=date(year, 1, 1), sales=amount)
        for year, amounts in sales.items()
        for county, amount in amounts.items()
    ]
    append_rows(input_dir, "stored_facts", facts)
    assert collect_sorted_rows(
        comparisons.rank_counties(spark, input_dir).filter("year = 2010")
    ) == [
        (2010, "Ash", 25, 2, -1, 1.0),
        (2010, "Birch", 25, 2, 0, 1.0),
        (2010, "Cedar", 50, 1, 2, 0.5),
    ]


def test_quarters_are_scaled_to_annual_total(spark, input_dir):
    quarters = [
        make_fact(datetyp="Q", period_start=date(2009, 3 * n - 2, 1), sales=10 * n)
        for n in (1, 2, 3, 4)
    ]
    append_rows(input_dir, "stored_facts", [*quarters, make_fact(sales=150)])
    balanced = modelling.balance_quarters_to_years(spark, input_dir)
    assert [row[-1] for row in collect_sorted_rows(balanced)] == pytest.approx(
        [15, 30, 45, 60]
    )
