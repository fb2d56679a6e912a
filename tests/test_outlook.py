"""Hand-worked values for the reports on growth, forecasts and settled counts; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countertrends.plans import outlook
from fixtures import panel_rows, write_tables


@pytest.mark.parametrize("days, forecast", [([5] * 14, 35), (list(range(14)), 14 + 15 + 16 + 17 + 18 + 19 + 20), (list(range(14, 0, -1)), 0)])
def test_forecast_extends_the_line(spark, days, forecast):
    row = spark.createDataFrame([(days,)], "days array<bigint>").select(F.expr(outlook.forecast_sql("days"))).first()
    assert row[0] == forecast


def test_settled_counts_leave_out_what_was_withdrawn(spark, scratch_dir):
    tables = write_tables(spark, scratch_dir, panel=panel_rows())
    south = outlook.settled_trend_ranking(spark, tables).where("state = 'south'").first()
    # 5, 10, 8, 12, 12 gives 5, 5, 0, 4, 0 as reported, and 5, 3, 0, 4, 0 once settled.
    assert (south.slope, south.settled_slope, south.withdrawn) == (pytest.approx(-1.1), pytest.approx(-0.9), 2)


def long_panel(spark, scratch_dir, places):
    first = dt.date(2020, 1, 27)
    labels = [(first + dt.timedelta(days=i)).strftime("d_%Y_%m_%d") for i in range(28)]
    schema = "state string, country string, lat double, lon double, " + ", ".join(f"{label} bigint" for label in labels)
    spark.createDataFrame(places, schema).write.parquet(f"{scratch_dir}/case_panel.parquet")
    return scratch_dir


def test_growth_phase_and_neighbours_across_the_date_line(spark, scratch_dir):
    daily = [1] * 14 + [2, 4, 6] + [0] * 11
    rising = [sum(daily[:i + 1]) for i in range(28)]
    flat = [7 + i // 2 for i in range(28)]
    places = [("a", "x", 0.5, 179.9, *rising), ("b", "y", 0.5, -179.9, *flat), ("c", "y", 0.5, 170.0, *flat), ("d", "y", 0.0, 0.0, *flat)]
    tables = long_panel(spark, scratch_dir, places)
    phase = outlook.country_growth_phases(spark, tables).where("country = 'x'").collect()
    # Seven-day cases: 7 up to day 13, then 8, 11, 16, 15, 14, 13, 12, 10 (8 a week before) and 6 (11 a week before).
    assert [tuple(r) for r in phase] == [("x", dt.date(2020, 2, 10), dt.date(2020, 2, 17), 8, 12, 7, 16, dt.date(2020, 2, 12), False)]
    near = {r.state: (r.own_cases, r.nearby_sites, r.nearby_cases) for r in outlook.nearby_outbreaks(spark, tables).collect()}
    assert near == {"a": (12, 1, 7), "b": (7, 1, 12), "c": (7, 0, 0)}
