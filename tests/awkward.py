"""Generate a full set of edge-case input tables with frequent ties, nulls and malformed values.

All data is synthetic, and the malformed markup and cells are intentional. Values are sampled from
small pools so that most tie-breaking rules are exercised.
"""

import html
import random
from datetime import date, datetime, timedelta

from tests.building import (
    ERROR_PAGE,
    HEADER,
    NO_RECORDS_PAGE,
    START,
    append_rows,
    csv_text,
    make_fact,
    raw_row,
    make_report_html,
    make_report_page,
    make_sector_page,
    table_row,
)
from tillroll.operators.csv_documents import SLICE_HEADERS
from tillroll.sources.tables import SHEET_SERIES

CODES = ["0100", "0101", "B7kx", "b7kx", "01 2", "é😀", "", "9"]
COUNTIES = [
    "Ash County",
    "ash county",
    "Ash County ",
    "Statewide",
    "",
    'O"Ré,\r\n',
    "😀",
    "ｚ",
    None,
]
NAMES = [
    "Unincorporated Ash County/span>",
    "Unincorporated Birch County</span>",
    "Unincorporated ",
    "Cedar (Unincorporated)",
    "Unincorporated Unincorporated Elm",
    "Unincorporated Statewide",
    "Unin<corporated Fir",
    "Gale (unincorporated)",
    'Holm, "Old"\nTown',
    "Ives",
    "Jura & Kea",
    "",
]
AMOUNTS = [
    "$1,234",
    "$7",
    "$7",
    "$90",
    "-$5",
    "D",
    " D ",
    "$0",
    "1D",
    " $12 ",
    "$9,000,000,000",
]
BAD_AMOUNTS = [
    "",
    "d",
    "n/a",
    "($5)",
    "$5.50",
    "+5",
    "5\n",
    "\t5",
    "$１２",
    "5\xa0",
    "1" * 19,
    "- 5",
]
PERIODS = [
    "2009 Annual",
    "2010 Annual*",
    "1909 Annual\n",
    "2009 Quarter 1",
    "2009 Quarter 4",
]
BAD_PERIODS = [
    "2009 Quarter 5",
    "2009 Quarter 1*",
    "2009 Quarter 2\n",
    " 2009 Annual",
    "A",
    "Q",
    "",
]
SECTORS = [
    "11",
    "31",
    "32",
    "44",
    " 44 ",
    "044",
    "52",
    "53",
    "61",
    "62",
    "99",
    "10",
    "31-33",
    "",
]
SHEET_CELLS = [
    "10",
    "-3",
    "2.5e9",
    "-2.5e9",
    " 7.5 ",
    "+.5",
    "5.",
    "",
    " ",
    "1,000",
    "NaN",
    "1d",
    "e",
]
SHEET_DATES = [
    "01/01/00",
    "1/1/00",
    "01/01/68",
    "01/01/69",
    "02/29/00",
    "02/30/90",
    "0/1/90",
    "",
]


def write_edge_case_tables(input_dir, seed: int = 7) -> None:
    """Write each input table as two files, with the rows in random order."""
    rng = random.Random(seed)
    tables = {
        "form_pages": _form_pages(rng),
        "report_pages": _report_pages(rng),
        "sector_pages": _sector_pages(),
        "sector_labels": _sector_labels(),
        "slice_files": _slice_files(rng),
        "slice_rows": _slice_rows(rng),
        "stored_facts": _tied_facts(rng) + _series_facts(rng),
        "wide_rows": _wide_rows(rng),
        "chart_files": _chart_files(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        append_rows(input_dir, name, rows[::2])
        append_rows(input_dir, name, rows[1::2])


def _weighted_choice(rng, common_values: list, rare_values: list):
    return rng.choice(rare_values if rng.random() < 0.1 else common_values)


def _form_pages(rng) -> list[dict]:
    def make_option() -> str:
        code = rng.choice([*CODES, "7777", "&lt;"])
        name = html.escape(rng.choice(NAMES))
        plain = f"<option>{code} - {name}</option>"
        marked_up = f'<OPTION a="1"><b>{code}</b> - {name}</Option >'
        invalid_options = [
            f"<option>{code}</option>",
            "<option>open",
            f"<!-- {plain} -->",
            "<optgroup>",
        ]
        return _weighted_choice(rng, [plain, marked_up], invalid_options)

    texts = [
        "".join(make_option() for _ in range(count)) for count in (0, 60, 75, 90, 470)
    ]
    return [
        {"page_id": 3 - i, "html": text}
        for i, text in enumerate([*texts, None, ERROR_PAGE])
    ]


def _report_pages(rng) -> list[dict]:
    def make_row_html(header) -> str:
        cells = {
            "Year": _weighted_choice(rng, PERIODS, BAD_PERIODS),
            "NAICS": f"<a href='#'>{rng.choice(SECTORS)}</a>",
            "Total Taxable": _weighted_choice(rng, AMOUNTS, BAD_AMOUNTS).replace(
                "$", "&#36;"
            ),
            "Units": _weighted_choice(rng, ["1", "1,204", "D"], BAD_AMOUNTS),
        }
        row_html = table_row(
            *(cells.get(name, "Caf&#xE9;s &amp;lt;") for name in header)
        )
        invalid_rows = [
            table_row("note"),
            row_html.replace("</tr>", ""),
            row_html.replace("</td>", "", 1),
            f"<!-- {row_html} -->",
            f"<SCRIPT>{row_html}</script>",
            "<tr></tr>",
        ]
        return _weighted_choice(
            rng, [row_html, row_html.replace("td>", "TD>")], invalid_rows
        )

    def make_page_html() -> str | None:
        irregular_headers = [
            HEADER[1:],
            (*HEADER, "More"),
            ("Year", *HEADER[:2], *HEADER[3:]),
        ]
        header = _weighted_choice(rng, [rng.sample(HEADER, 5)], irregular_headers)
        rows = [make_row_html(header) for _ in range(rng.choice([0, 1, 2, 9, 9, 9, 9]))]
        text = make_report_html(
            *rows, name=html.escape(rng.choice(NAMES)), header=header
        )
        failed_pages = [
            None,
            ERROR_PAGE,
            NO_RECORDS_PAGE,
            text + NO_RECORDS_PAGE + ERROR_PAGE,
        ]
        return rng.choice(
            [*[text] * 12, *failed_pages, text[:-40], text.replace("lblLoc", "other")]
        )

    return [
        make_report_page(
            page_id,
            make_page_html(),
            seconds=60 * rng.randrange(16) + rng.choice([0, 0, 0, 0.000001, 30]),
            code=rng.choice([*CODES, None]),
            form_id=rng.randrange(9),
            location_seq=rng.randrange(-3, 22),
        )
        for page_id in range(-5, 155)
    ]


def _sector_pages() -> list[dict]:
    entries = [
        ("<b>11</b>", "Farms &amp; Nets"),
        ("31-33", "Works"),
        ("32", "Repeated"),
        ("44", "county"),
        ("52", "Banks"),
        ("53", "Lets"),
        ("61", "Care"),
        ("62", "care"),
        ("49-48", "Backward"),
        (" 71", "Padded"),
        ("720", "Long"),
        ("81",),
    ]
    incomplete_page = {
        "page_id": 3,
        "html": table_row("Code", "Title") + table_row("11", "Draft"),
    }
    stale_page = make_sector_page(1, ("11", "Outdated"))
    return [stale_page, make_sector_page(2, *entries), incomplete_page, {"page_id": 4}]


def _sector_labels() -> list[dict]:
    short_names = {
        "Farms & Nets": 'Agr. `x`, "y"',
        "Banks": "LOANS",
        "Lets": "LOANS",
        "works": "None",
    }
    return [
        {"long_name": name, "short_name": label} for name, label in short_names.items()
    ]


def _slice_files(rng) -> list[dict]:
    pools = {
        "location_name": [*NAMES, *["Ives"] * 40],
        "location_id": [*CODES, "Statewide"],
        "NAICS": ["11", " -44 "],
        "Units": ["1", "2.5", ""],
        "naicstyp": [""],
    }

    def make_csv() -> str:
        header = rng.choices([*SLICE_HEADERS, "", "year", "location_name"], k=8)
        records = [
            [rng.choice(pools.get(name, AMOUNTS)) for name in header] for _ in range(8)
        ]
        records = [
            _weighted_choice(rng, [record], [record[:3], [*record, "x"], []])
            for record in records
        ]
        return csv_text([[], header, *records], rng.choice(["\n", "\r\n"]))

    texts = [*(make_csv() for _ in range(30)), None, "", "\n\r\n", "Year,NAICS"]
    return [
        {"slice_no": (i * 7) % 34 - 9, "csv_text": text} for i, text in enumerate(texts)
    ]


def _slice_rows(rng) -> list[dict]:
    rows = []
    for location_seq in range(-4, 30):
        name, code = rng.choice([*NAMES, None]), rng.choice(
            [*CODES, "Statewide", "Statewide"]
        )
        for day_offset in rng.sample(range(3), rng.choice([1, 1, 2])):
            rows += [
                raw_row(
                    location_seq,
                    row_pos,
                    year_label=_weighted_choice(rng, PERIODS, [*BAD_PERIODS, None]),
                    naics=_weighted_choice(rng, SECTORS, [None]),
                    description=rng.choice([*NAMES, None]),
                    total_taxable=_weighted_choice(rng, AMOUNTS, [*BAD_AMOUNTS, None]),
                    units=_weighted_choice(
                        rng, ["1", "2", "1,204", "D"], [*BAD_AMOUNTS, None]
                    ),
                    location_name=rng.choice(NAMES) if rng.random() < 0.03 else name,
                    location_id=code,
                    naicstyp=_weighted_choice(rng, ["2"], [" 3", "n2"]),
                    fetched_at=START + timedelta(days=day_offset),
                )
                for row_pos in range(rng.randint(1, 25))
            ]
    return rows + rng.choices(rows, k=80)


def _tied_facts(rng) -> list[dict]:
    """Generate fact rows with low-cardinality keys, so that many rows share a key."""
    period_starts = [date(2009, 1, 1), date(2010, 1, 1)]
    edge_case_dates = [date(2009, 2, 14), date(1909, 1, 1), date(2018, 1, 1), None]
    load_times = [
        datetime(2001, 1, 1),
        datetime(2016, 1, 1),
        START,
        datetime(2019, 1, 1),
    ]
    return [
        make_fact(
            location_id=rng.choice(CODES),
            location_name=rng.choice([*NAMES, None]),
            county_name=rng.choice(COUNTIES),
            datetyp=_weighted_choice(rng, ["A", "Q"], ["a", "Total", None]),
            period_start=_weighted_choice(rng, period_starts, edge_case_dates),
            naics=_weighted_choice(
                rng, [11, 44, 52], [53, 61, 62, 99, -1, 10**9, None]
            ),
            sales=rng.choice([-90, -7, 0, 7, 7, 90]),
            units=rng.choice([-1, 0, 1, 2]),
            is_suppressed=rng.random() < 0.2,
            loaded_at=rng.choice(load_times)
            - timedelta(microseconds=rng.choice([0, 0, 1])),
        )
        for _ in range(900)
    ]


def _series_facts(rng) -> list[dict]:
    """Generate longer time series with gaps, spikes, constant runs and mid-quarter dates."""
    return [
        make_fact(
            location_id=f"S{location}",
            county_name=COUNTIES[location % 6],
            datetyp=grain,
            period_start=date(year, month, _weighted_choice(rng, [1], [20])),
            naics=naics,
            sales=_weighted_choice(
                rng, range(100, 101 + 4 * location), [0, -50, 5000, 3 * 10**9]
            ),
            units=rng.randint(0, 9),
            is_suppressed=rng.random() < 0.05,
            loaded_at=datetime(year + 1, 4, 1),
        )
        for location in range(9)
        for naics in rng.sample([11, 31, 44, 52], 2)
        for year in (2010, 2011, 2013, 2014, 2015, 2016)
        for grain, month in [("A", 1), ("Q", 1), ("Q", 4), ("Q", 7), ("Q", 10)]
        for _ in range(_weighted_choice(rng, [1], [0, 2]))
    ]


def _wide_rows(rng) -> list[dict]:
    rows = [
        {
            "year_text": _weighted_choice(
                rng, SHEET_DATES, [" 1/1/92", "1/1/92\n", "1/1/1992", None]
            ),
            "county": rng.choice([*COUNTIES, *["Orvenmark County"] * 4]),
            **{series: rng.choice([*SHEET_CELLS, None]) for series in SHEET_SERIES},
        }
        for _ in range(90)
    ]
    for cell in ("n/a", "-0.25", ""):
        rows.append(
            {"year_text": "1/1/92", "county": cell, **dict.fromkeys(SHEET_SERIES, cell)}
        )
    return [{"line_no": 50 - i, **row} for i, row in enumerate(rows)]


def _chart_files(rng) -> list[dict]:
    def make_csv() -> str:
        series = rng.choices(
            ["Misc.", "Boats, Nets", 'Pipes 12"', "Cafés", ""], k=rng.randrange(5)
        )
        records = [
            [
                rng.choice(SHEET_DATES),
                rng.choice(COUNTIES),
                *rng.choices(SHEET_CELLS, k=5),
            ]
            for _ in range(rng.randrange(6))
        ]
        records = [record[: rng.randrange(8)] for record in records]
        return csv_text([["year", "county", *series], *records], "\r\n")

    texts = [*(make_csv() for _ in range(20)), None, "", "year\n1/1/92"]
    return [{"file_id": i, "csv_text": text} for i, text in enumerate(texts)]
