"""Test column functions against examples and Python's parsers. Edge-case inputs are synthetic."""

import csv
import html
import io
import re
from datetime import date, datetime
from functools import partial
from html.entities import html5

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, transform, when

from tests.comparing import evaluate
from tillroll.functions import amounts, captions, markup, periods, places, urls
from tillroll.functions.csv_text import csv_fields, split_csv_records

# Disable shrinking: it is too slow when each example runs a Spark job over a batch of texts.
batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate]
)


def text_batch_strategy(*fragments: str):
    text_strategy = st.lists(st.sampled_from(fragments), max_size=12).map("".join)
    return st.lists(text_strategy, min_size=100, max_size=200)


def measure(cell):
    return when(amounts.is_measure(cell), amounts.parse_measure(cell))


def parsed_csv(document):
    return transform(split_csv_records(document), csv_fields)


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            measure,
            {
                "$1,234": 1234,
                "D": 0,
                "-$5": -5,
                " $9,000,000,000 ": 9 * 10**9,
                None: None,
            },
        ),
        (
            measure,
            {
                "9" * 18: 10**18 - 1,
                "9" * 19: None,
                "($5)": None,
                "$５": None,
                "5\n": None,
            },
        ),
        (
            amounts.is_withheld,
            {"D": True, " D ": True, "1D": False, "d": False, None: False},
        ),
        (
            amounts.parse_code,
            {" 44 ": 44, "044": 44, "-4": None, "31-33": None, "1" * 10: None},
        ),
        (
            amounts.parse_chart_value,
            {None: 0, " ": 0, "-.5e1": -5, "1,0": None, "1e999": None},
        ),
        (
            amounts.parse_chart_value,
            {"NaN": None, "Infinity": None, "1f": None, "0x10": None},
        ),
        (
            periods.period_grain,
            {"2005 Annual*": "A", "2005 Quarter 4": "Q", "Total": "Total"},
        ),
        (
            periods.period_start,
            {"2005 Quarter 4": date(2005, 10, 1), "2005 Quarter 5": None},
        ),
        (
            places.clean_location_name,
            {"Ash</span>": "Ash", "Ash/sp<an> ": "Ash ", None: None},
        ),
        (
            places.opened_county,
            {"Unincorporated Ash": "Ash", "Ash (unincorporated)": None},
        ),
        (places.option_name, {"0100 - Ash - East": "Ash - East", "0100": ""}),
        (
            urls.requested_location,
            {"?Location=0 1&a": "0 1", "?SubLocation=1": "Statewide"},
        ),
        (urls.requested_level, {"?a=1&Sumby=n2": "2", "?Sumby=s2": None}),
        (
            markup.text_of,
            {"<b>A</b> &amp; B ": "A & B ", "&lt;i&gt;": "<i>", "&amp;lt;": "&lt;"},
        ),
        (
            markup.text_of,
            {"1 < 2 > 0": "1 < 2 > 0", '<a title="x>y">z</a>': "z", None: None},
        ),
        (markup.visible, {"a<!-- <script> -->b<STYLE>--></style >c<script>d": "abc"}),
    ],
)
def test_column_function_returns_expected_values(spark, function, cases):
    assert evaluate(spark, function, list(cases)) == list(cases.values())


@batch_settings
@given(text_batch_strategy("$", ",", "D", "-", " ", "0", "7", "123456789"))
def test_measure_parsing_follows_cleaning_rules(spark, cells):
    cleaned = [re.sub("[$,]", "", cell).replace("D", "0").strip(" ") for cell in cells]
    expected = [
        int(text) if re.fullmatch("-?[0-9]{1,18}", text) else None for text in cleaned
    ]
    assert evaluate(spark, measure, cells) == expected


@batch_settings
@given(text_batch_strategy("a", " ", ",", '"', '""', "\n", "\r\n", "é"))
def test_csv_parsing_matches_stdlib_reader(spark, documents):
    readers = [csv.reader(io.StringIO(document, newline="")) for document in documents]
    expected = [[record for record in reader if record] for reader in readers]
    assert evaluate(spark, parsed_csv, documents) == expected


def test_entity_decoding_matches_html_unescape(spark):
    code_points = [
        0,
        9,
        39,
        *range(128, 161),
        0xD800,
        0xFEFF,
        0x1F600,
        0x110000,
        10**30,
    ]
    texts = [f"[&{name} ]" for name in html5] + [
        "R&D",
        "&",
        "&&amp;",
        "&#;",
        "&#x;",
        "&nosuch;",
    ]
    texts += [
        f"&#{code_point};&#x{code_point:X};&#00{code_point} "
        for code_point in code_points
    ]
    assert evaluate(spark, markup.text_of, texts) == [
        html.unescape(text) for text in texts
    ]


def test_sheet_date_parsing_matches_strptime(spark):
    def try_parse_date(text):
        try:
            return datetime.strptime(text, "%m/%d/%y").date()
        except ValueError:
            return None

    parts = ["0", "1", "02", "12", "13", "29", "31"]
    texts = [
        f"{m}/{d}/{y}"
        for m in parts
        for d in parts
        for y in ("00", "68", "69", "96", "1996")
    ]
    assert evaluate(spark, periods.parse_sheet_date, texts) == list(
        map(try_parse_date, texts)
    )


def test_ignores_unclosed_rows_and_cells(spark):
    page = "<track><tr><td>lost<TR class=a><td>open<td>a</td><th></th></tr><tr></tr><tr><td>b</td>"
    assert evaluate(spark, markup.table_rows, [page]) == [[["a", ""], []]]


def test_parses_long_cells_without_truncation(spark):
    cell = "<b>x</b>&amp;" * 100_000
    field = 'x""\n' * 100_000
    page = f"<tr><td>{cell}</td></tr>"
    texts = evaluate(
        spark, lambda text: markup.extract_texts(markup.table_rows(text)[0]), [page]
    )
    assert texts == [["x&" * 100_000]]
    assert evaluate(spark, parsed_csv, [f'"{field}"']) == [[['x"\n' * 100_000]]]


def test_axis_captions(spark):
    cases = {
        1e9: "$1B",
        1e10: "$10B",
        1.5e9: "$1.5B",
        5e5: "$0.0005B",
        0.9: "$0B",
        -0.1: "$-0.000000001B",
        1e20: "$100000000000B",
        None: None,
    }
    assert evaluate(spark, captions.axis_caption, list(cases), "double") == list(
        cases.values()
    )


def test_segment_captions_round_half_toward_positive_infinity(spark):
    cases = {4e8: "X $0B", -4e8: "X $0B", 2.5e9: "X $3B", -2.5e9: "X $-2B", None: None}
    format_caption = partial(captions.segment_caption, lit("X"))
    assert evaluate(spark, format_caption, list(cases), "double") == list(
        cases.values()
    )


def test_period_tokens():
    tokens = periods.build_period_tokens()
    assert (len(tokens), tokens[:4]) == (62, ["2018Q1", "2017Q4", "2005AN", "2005Q1"])
    assert periods.parse_period_token("2017Q4") == ("Q", date(2017, 10, 1))
    with pytest.raises(ValueError, match="2017Q5"):
        periods.parse_period_token("2017Q5")
