"""Test level shifts, forecasts, imputation and expected sales on synthetic and holdout data."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.building import append_rows, make_fact
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tillroll.plans import modelling
from tillroll.sources.tables import table_path

QUARTERS = [
    date(year, month, 1) for year in range(2005, 2017) for month in (1, 4, 7, 10)
]


def test_detects_only_persistent_level_shifts(spark, input_dir):
    rng = random.Random(3)
    scenarios = {
        "up": lambda t, naics: 1.6 if t >= 22 else 1,
        "down": lambda t, naics: 0.6 if t >= 33 else 1,
        "twice": lambda t, naics: 1.7 ** ((t >= 9) + (t >= 30)),
        "trend": lambda t, naics: 1.08**t,
        "spike": lambda t, naics: 9 if t == 25 else 1,
        "passing": lambda t, naics: 1.8 if 24 <= t < 29 else 1,
        "own season": lambda t, naics: 3 if t % 4 == 2 else 1,
        "one sector": lambda t, naics: 2 if t >= 22 and naics == 11 else 1,
        **{f"plain {n}": lambda t, naics: 1 for n in range(25)},
    }

    def sample_baseline_sales(t):
        downturn_factor = 0.7 if t >= 15 else 1
        return (
            1e6 * downturn_factor * (1 + 0.3 * (t % 4)) * math.exp(rng.gauss(0, 0.05))
        )

    facts = [
        make_fact(
            location_id=location,
            datetyp="Q",
            period_start=quarter,
            naics=naics,
            sales=int(sample_baseline_sales(t) * multiplier(t, naics)),
        )
        for location, multiplier in scenarios.items()
        for naics in (11, 23, 44, 52, 72)
        for t, quarter in enumerate(QUARTERS)
        if rng.random() > 0.03
    ]
    append_rows(input_dir, "stored_facts", facts + facts[::11])
    shifts = modelling.detect_level_shifts(spark, input_dir)
    expected = [
        ("down", 33, 0.6),
        ("twice", 9, 1.7),
        ("twice", 30, 1.7),
        ("up", 22, 1.6),
    ]
    assert collect_sorted_rows(shifts, "location_id", "quarter_start", "factor") == [
        (name, QUARTERS[t], pytest.approx(factor, rel=0.1))
        for name, t, factor in expected
    ]


def test_forecasts_cover_counties_with_complete_prior_year(spark, tables_dir):
    expected = run_sql(
        """WITH sums AS (
            SELECT county_name, date_trunc('quarter', period_start)::DATE AS quarter_start,
                   sum(sales)::BIGINT AS sales
            FROM stored_facts WHERE datetyp = 'Q' AND county_name IS NOT NULL GROUP BY ALL)
        SELECT county_name, quarter_start, sales AS actual, baseline
        FROM (SELECT county_name, (sums.quarter_start + INTERVAL 1 YEAR)::DATE AS quarter_start,
                     sales AS baseline
              FROM sums WHERE year(sums.quarter_start) = 2015
              QUALIFY count(*) OVER (PARTITION BY county_name) = 4)
        LEFT JOIN sums USING (county_name, quarter_start)""",
        tables_dir,
    )
    forecasts = modelling.forecast_county_sales(spark, tables_dir).toArrow()
    assert_same_table(forecasts.drop_columns("forecast"), expected)
    assert all(
        0 <= forecast < math.inf for forecast in forecasts["forecast"].to_pylist()
    )


def test_forecast_extrapolates_trend_and_seasonality(spark, input_dir):
    facts = [
        make_fact(
            datetyp="Q",
            period_start=quarter,
            sales=int(1e9 * 1.1 ** (quarter.year - 2005) * quarter.month),
        )
        for quarter in QUARTERS
    ]
    append_rows(input_dir, "stored_facts", [*facts, facts[-6]])
    for row in modelling.forecast_county_sales(spark, input_dir).collect():
        assert row.forecast == pytest.approx(row.actual)


def test_imputation_covers_suppressed_and_holdout_facts(spark, tables_dir):
    expected = run_sql(
        """SELECT location_id, datetyp, period_start, naics,
               if(is_suppressed, NULL, sales) AS actual
        FROM stored_facts
        WHERE datetyp IN ('A', 'Q') AND period_start IS NOT NULL AND naics IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY location_id, datetyp, period_start, naics
                    ORDER BY loaded_at DESC, sales DESC, units DESC, is_suppressed) = 1
            AND (is_suppressed OR (sales > 0 AND year(period_start) >= 2016))""",
        tables_dir,
    )
    estimates = modelling.impute_suppressed_sales(spark, tables_dir).toArrow()
    assert_same_table(estimates.drop_columns("estimate"), expected)
    assert all(
        0 < estimate < math.inf for estimate in estimates["estimate"].to_pylist()
    )


def test_imputation_returns_no_rows_without_training_data(spark, input_dir):
    facts = [
        make_fact(is_suppressed=True, sales=0),
        make_fact(period_start=date(2016, 1, 1)),
    ]
    append_rows(input_dir, "stored_facts", facts)
    assert modelling.impute_suppressed_sales(spark, input_dir).count() == 0


def test_forecasts_outperform_seasonal_naive_baseline(spark, sample_dir, output_dir):
    forecasts = modelling.forecast_county_sales(spark, sample_dir, output_dir)
    holdout = forecasts.where("actual > 0").toPandas()
    errors = (
        (holdout[["forecast", "baseline"]].div(holdout["actual"], axis=0) - 1)
        .abs()
        .median()
    )
    assert len(holdout) >= 100 and errors["forecast"] < errors["baseline"]
    (metrics,) = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/forecast_errors")
    )
    assert metrics == pytest.approx((len(holdout), *errors), rel=0.05)


def test_imputation_outperforms_sector_mean_baseline(spark, sample_dir, output_dir):
    estimates = modelling.impute_suppressed_sales(spark, sample_dir, output_dir)
    holdout = estimates.where("actual IS NOT NULL").toPandas()
    error = np.log(holdout["estimate"] / holdout["actual"]).abs().mean()
    (metrics,) = spark.read.parquet(f"{output_dir}/estimate_errors").collect()
    assert len(holdout) >= 100 and error < 0.2 * metrics.baseline_error
    assert (metrics.n_tested, metrics.model_error) == pytest.approx(
        (len(holdout), error)
    )


@pytest.mark.parametrize(
    "job", [modelling.forecast_county_sales, modelling.impute_suppressed_sales]
)
def test_holdout_sales_do_not_leak_into_models(spark, awkward_dir, input_dir, job):
    facts = pq.read_table(table_path(awkward_dir, "stored_facts")).to_pylist()
    for row in facts:
        if row["period_start"] and row["period_start"].year >= 2016:
            row["sales"] *= 13
    append_rows(input_dir, "stored_facts", facts)
    perturbed, original = (
        job(spark, folder).drop("actual") for folder in (input_dir, awkward_dir)
    )
    assert_same_table(perturbed.toArrow(), original.toArrow())


def assert_matches_least_squares(fitted: pd.DataFrame) -> None:
    for _, group in fitted.groupby("year"):
        design = pd.get_dummies(group[["location_id", "naics"]].astype(str)).to_numpy(
            float
        )
        effects = np.linalg.lstsq(design, np.log(group["sales"]), rcond=1e-10)[0]
        assert np.allclose(group["expected_sales"], np.exp(design @ effects), rtol=1e-9)


def test_expected_sales_match_least_squares_fit(spark, tables_dir):
    annual_sales = run_sql(
        """SELECT year(period_start)::INT AS year, location_id, naics, sum(sales)::BIGINT AS sales
        FROM stored_facts
        WHERE datetyp = 'A' AND NOT is_suppressed AND naics IS NOT NULL AND period_start IS NOT NULL
        GROUP BY ALL HAVING sum(sales) > 0""",
        tables_dir,
    )
    fitted = modelling.expected_location_sales(spark, tables_dir).toArrow()
    assert_same_table(fitted.drop_columns("expected_sales"), annual_sales)
    assert_matches_least_squares(fitted.to_pandas())


def test_expected_sales_with_sparse_and_disconnected_sectors(spark, input_dir):
    cycle_edges = [(n, code) for n in range(30) for code in (n, (n + 1) % 30)]
    disconnected_edges = [(n, code) for n in (40, 41) for code in (90, 91)] + [(50, 99)]
    rng = random.Random(5)
    facts = [
        make_fact(location_id=str(n), naics=code, sales=rng.randint(1, 10**6))
        for n, code in cycle_edges + disconnected_edges
    ]
    append_rows(input_dir, "stored_facts", facts)
    assert_matches_least_squares(
        modelling.expected_location_sales(spark, input_dir).toPandas()
    )
