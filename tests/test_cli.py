"""Test the command-line interface."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.building import append_rows, read_csv_files, make_fact
from tests.comparing import collect_sorted_rows
from tillroll import cli
from tillroll.jobs import JOBS


@pytest.fixture
def run(spark, input_dir, output_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    append_rows(
        input_dir,
        "stored_facts",
        [make_fact(), make_fact(location_id="0101", sales=20)],
    )
    return lambda job_name, *options: cli.main(
        [job_name, input_dir, output_dir, *options]
    )


def test_export_job_writes_to_output_dir(run, output_dir, capsys):
    run("export_state_annual", "--show", "5")
    assert read_csv_files(f"{output_dir}/state_annual")[0][1] == [
        "2009-01-01",
        "30",
        "2",
    ]
    assert "2009-01-01" in capsys.readouterr().out


def test_saves_result_of_read_only_job(run, spark, output_dir):
    run("top_locations_by_sector", "--places", "1")
    saved_df = spark.read.parquet(f"{output_dir}/top_locations_by_sector")
    assert collect_sorted_rows(saved_df, "location_id") == [("0101",)]


@pytest.mark.parametrize(
    "line, option, value",
    [
        ("build_request_manifest a b --years 2019 2020", "years", [2019, 2020]),
        ("refresh_annual_totals a b --since 2017-02-01", "since", datetime(2017, 2, 1)),
        ("build_facts a b --strict", "strict", True),
        ("stack_chart_files a b --csv-dir sheets", "csv_dir", "sheets"),
    ],
)
def test_parses_typed_options(line, option, value):
    assert getattr(cli.build_parser().parse_args(line.split()), option) == value


def test_option_without_default_is_required(capsys):
    def merge(spark, input_dir, *, earlier_dir: str):
        """Merge with an earlier run."""

    parser = cli.build_parser({"merge": merge})
    assert parser.parse_args("merge a b --earlier-dir c".split()).earlier_dir == "c"
    with pytest.raises(SystemExit):
        parser.parse_args("merge a b".split())
    assert "required: --earlier-dir" in capsys.readouterr().err


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
