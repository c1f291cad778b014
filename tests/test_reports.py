"""Strict and tolerant reading of report pages. The damaged pages are made up for the tests."""

import itertools
import re
from html.parser import HTMLParser

import pytest

from tests.building import (
    ERROR_PAGE,
    HEADER,
    NO_RECORDS_PAGE,
    append_rows,
    data_row,
    make_report_html,
    make_report_page,
    table_row,
)
from tests.comparing import collect_sorted_rows
from tillroll.operators.facts import (
    get_latest_page_rows,
    assign_page_counties,
    get_rejected_page_rows,
    rejected_rows,
    with_counties,
)
from tillroll.operators.reports import (
    is_loaded,
    get_latest_pages,
    parse_reports,
    explode_report_rows,
)
from tillroll.plans.ingest import (
    audit_report_pages,
    ingest_reports,
    recover_irregular_tables,
)
from tillroll.sources.tables import read_table

ROWS = [data_row("$1"), data_row("$22"), data_row("$333")]
FOOTER = table_row("D: held back") + data_row("$999")
VALID_REPORT = make_report_html(*ROWS, FOOTER)


def add_pages(input_dir, *html_pages):
    append_rows(
        input_dir,
        "report_pages",
        [make_report_page(i, html) for i, html in enumerate(html_pages)],
    )


def test_each_page_gets_first_matching_status(spark, input_dir):
    cases = [
        (VALID_REPORT, "loaded", 3),
        (VALID_REPORT + NO_RECORDS_PAGE + ERROR_PAGE, "error", 0),
        (VALID_REPORT + NO_RECORDS_PAGE, "empty", 0),
        (None, "malformed", 0),
        (make_report_html(), "malformed", 0),
        (VALID_REPORT.replace("Description", "Units"), "malformed", 0),
        (VALID_REPORT.replace("Location:", "Place:"), "malformed", 0),
        (make_report_html(ROWS[0], FOOTER), "single_row", 1),
    ]
    add_pages(input_dir, *(html for html, *_ in cases))
    actual = collect_sorted_rows(
        audit_report_pages(spark, input_dir), "page_id", "status", "n_rows"
    )
    assert actual == [(i, *expected) for i, (_, *expected) in enumerate(cases)]


def test_single_row_report_loads_only_when_min_rows_is_one(spark, input_dir):
    add_pages(input_dir, make_report_html(ROWS[0]))
    assert ingest_reports(spark, input_dir).count() == 0
    assert ingest_reports(spark, input_dir, min_rows=1).count() == 1


def test_page_level_county_assignment_matches_row_level(spark, awkward_dir):
    parsed_df = parse_reports(read_table(spark, awkward_dir, "report_pages"))
    latest_df = parsed_df.join(
        get_latest_pages(parsed_df.filter(is_loaded())), "page_id", "semi"
    )
    expected_df = with_counties(explode_report_rows(latest_df, "fetched_at"))
    assert (
        collect_sorted_rows(get_latest_page_rows(parsed_df), *expected_df.columns)
        == collect_sorted_rows(expected_df)
        != []
    )


def test_rejected_rows_match_before_and_after_county_assignment(spark, awkward_dir):
    parsed_df = parse_reports(read_table(spark, awkward_dir, "report_pages"))
    page_counties_df = assign_page_counties(parsed_df)
    before_df = get_rejected_page_rows(parsed_df, page_counties_df)
    after_df = rejected_rows(get_latest_page_rows(parsed_df))
    assert (
        before_df.dtypes == after_df.dtypes
        and collect_sorted_rows(before_df) == collect_sorted_rows(after_df) != []
    )


def test_recovers_original_rows_from_malformed_pages(spark, input_dir):
    spacer = table_row("continued", "&nbsp;")
    cases = [
        (re.sub("</t[rdh]>", "\n  ", VALID_REPORT), "omitted_closing_tags", 0),
        (
            VALID_REPORT.replace(ROWS[1], ROWS[1].replace("</tr>", "")),
            "omitted_closing_tags",
            2,
        ),
        (
            f"<table>{table_row('Home', 'Reports')}</table>{VALID_REPORT}",
            "layout_table",
            0,
        ),
        (
            f"<table>{table_row('Home')}<tr><td>{VALID_REPORT}</td></tr></table>",
            "layout_table",
            0,
        ),
        (
            VALID_REPORT.replace("Total Taxable", " total taxable"),
            "irregular_header",
            0,
        ),
        (
            re.sub("<t.>(Description|Shops)</t.>", "", VALID_REPORT),
            "irregular_header",
            0,
        ),
        (VALID_REPORT.replace("Location:", "Place:"), "no_location", 0),
        (make_report_html(*ROWS[:2], spacer, ROWS[2], FOOTER), "spacer_row", 2),
    ]
    add_pages(
        input_dir,
        *(html for html, *_ in cases),
        VALID_REPORT,
        ERROR_PAGE,
        None,
        make_report_html(),
    )
    columns = [
        "page_id",
        "row_pos",
        "total_taxable",
        "year_label",
        "defect",
        "n_ingested",
    ]
    assert collect_sorted_rows(
        recover_irregular_tables(spark, input_dir), *columns
    ) == [
        (page_id, row_pos, amount, "2009 Annual", *expected)
        for page_id, (_, *expected) in enumerate(cases)
        for row_pos, amount in enumerate(["$1", "$22", "$333"])
    ]


@pytest.mark.parametrize(
    "omitted, row_is_safe", [("^$", "</td>"), ("</t[rdh]>", "\n<tr>")]
)
def test_recovers_only_complete_rows_from_truncated_pages(
    spark, input_dir, omitted, row_is_safe
):
    unit_counts = ["111", "222", "333"]
    rows = [
        table_row("2009 Annual", "44", "Shops", "$1", count) for count in unit_counts
    ]
    page = re.sub(omitted, "", make_report_html(*rows, FOOTER, header=HEADER))
    truncated_pages = [page[:length] for length in range(page.index("</table>"))]
    add_pages(input_dir, *truncated_pages)
    assert collect_sorted_rows(
        recover_irregular_tables(spark, input_dir), "page_id", "units"
    ) == [
        (i, count)
        for i, html in enumerate(truncated_pages)
        for count in unit_counts
        if count + row_is_safe in html
    ]


def test_recovered_rows_are_superset_of_ingested_rows(spark, sample_dir):
    columns = ["page_id", "row_pos", "year_label", "naics", "total_taxable", "units"]
    recovered = collect_sorted_rows(
        recover_irregular_tables(spark, sample_dir), *columns
    )
    recovered_page_ids = {row[0] for row in recovered}
    ingested = {
        (page_id, row_pos, *(cell.strip() for cell in cells))
        for page_id, row_pos, *cells in collect_sorted_rows(
            ingest_reports(spark, sample_dir), *columns
        )
        if page_id in recovered_page_ids
    }
    assert ingested and ingested < set(recovered)


class TableParser(HTMLParser):
    """Reference parser that collects each row's cell text using Python's lenient HTMLParser."""

    def __init__(self, html: str):
        super().__init__()
        self.rows, self.in_cell = [], False
        self.feed(html)
        if self.in_cell:
            self.rows.pop()

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append([])
            self.in_cell = False
        elif tag in ("td", "th"):
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag not in ("td", "th", "tr", "table")

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


def test_ingested_and_recovered_rows_match_reference_parser(spark, sample_dir):
    required_headers = ["year", "naics", "total taxable", "units"]
    expected = set()
    for page in read_table(spark, sample_dir, "report_pages").collect():
        rows = (
            [cell.strip() for cell in row] for row in TableParser(page.html or "").rows
        )
        header_candidates = ([cell.lower() for cell in row] for row in rows)
        header = next(
            (
                names
                for names in header_candidates
                if set(required_headers) <= set(names)
            ),
            [],
        )
        body_rows = itertools.takewhile(lambda row: len(row) != 1, rows)
        for row_pos, row in enumerate(
            row for row in body_rows if len(row) == len(header)
        ):
            expected.add(
                (
                    page.page_id,
                    row_pos,
                    *(row[header.index(name)] for name in required_headers),
                )
            )

    columns = ["page_id", "row_pos", "year_label", "naics", "total_taxable", "units"]
    recovered = set(
        collect_sorted_rows(recover_irregular_tables(spark, sample_dir), *columns)
    )
    ingested = {
        (page_id, row_pos, *(cell.strip() for cell in cells))
        for page_id, row_pos, *cells in collect_sorted_rows(
            ingest_reports(spark, sample_dir), *columns
        )
    }
    assert recovered - ingested and ingested | recovered <= expected

    # Valid single-row reports are excluded by the min_rows rule, not because they are malformed.
    single_row_pages_df = audit_report_pages(spark, sample_dir).filter(
        "status = 'single_row'"
    )
    skipped_page_ids = sorted(row[:1] for row in expected - ingested - recovered)
    assert skipped_page_ids == collect_sorted_rows(single_row_pages_df, "page_id")
