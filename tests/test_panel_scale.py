"""Plans and sizes that keep the panel reports even with many areas."""

import datetime as dt
from statistics import pstdev

import pytest

from countertrends.operators.ranking import contenders
from countertrends.operators.stats import series_weekly_stats
from countertrends.plans import outlook
from countertrends.sources import panel as P


def _panel(spark, counts):
    """One area per list of daily totals, from Monday 2020-03-02 on."""
    labels = [f"d_2020_03_{day:02}" for day in range(2, 2 + len(counts[0]))]
    return spark.createDataFrame([(f"s{i}", "land", 1.0, 1.0, *row) for i, row in enumerate(counts)],
                                 "state string, country string, lat double, lon double, " + ", ".join(f"{x} bigint" for x in labels))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_areas_with_one_row_are_not_shuffled(spark):
    series = P.merge_areas(_panel(spark, [[1, 3, 2], [0, 0, 5]]))
    assert "Exchange hashpartitioning" not in _plan(series)
    assert {r.state: r.daily for r in series.collect()} == {"s0": [1, 2, 0], "s1": [0, 0, 5]}


def test_settled_slopes_take_one_pass_over_the_days(spark, scratch_dir, monkeypatch):
    sorted_inputs = []
    ordinal = outlook.with_ordinal
    monkeypatch.setattr(outlook, "with_ordinal", lambda df, *rest: sorted_inputs.append(_plan(df)) or ordinal(df, *rest))
    _panel(spark, [[5, 10, 8, 12], [0, 1, 2, 3]]).write.parquet(f"{scratch_dir}/case_panel.parquet")
    rows = {r.state: (r.slope, r.settled_slope, r.withdrawn) for r in outlook.settled_trend_ranking(spark, scratch_dir).collect()}
    # Daily counts 5, 5, 0, 4 and settled ones 5, 3, 0, 4.
    assert rows == {"s0": (pytest.approx(-0.8), pytest.approx(-0.6), 2), "s1": (pytest.approx(0.3), pytest.approx(0.3), 0)}
    assert "cumulative" not in sorted_inputs[0]  # the days are not worked through again for sorting


def test_weekly_statistics_need_no_grouping(spark):
    big = 3_000_000_000
    panel = _panel(spark, [[1, 3, 6], [big, 3 * big, 3 * big]])
    stats = series_weekly_stats(P.merge_areas(panel), P.date_axis(panel), ["state"])
    assert "Exchange hashpartitioning" not in _plan(stats)
    rows = {r.state: (r.week_start, r.max_value, r.min_value, r.avg_value, r.dev_std, r.days) for r in stats.collect()}
    week = dt.date(2020, 3, 2)
    assert rows == {"s0": (week, 3, 1, 2.0, pytest.approx((2 / 3) ** 0.5), 3),
                    "s1": (week, 2 * big, 0, float(big), pytest.approx(big * (2 / 3) ** 0.5), 3)}


def _weekly(spark, first_day, *rows):
    """Weekly statistics of rows (state, daily counts), whose days start at ``first_day``."""
    days = [first_day + dt.timedelta(days=i) for i in range(len(rows[0][1]))]
    axis = P.DateAxis.from_labels([day.strftime("d_%Y_%m_%d") for day in days])
    return series_weekly_stats(spark.createDataFrame(rows, "state string, daily array<bigint>"), axis, ["state"])


def test_weekly_statistics_are_written_once_for_all_weeks(spark):
    monday = dt.date(2020, 3, 2)
    short, long = (_plan(_weekly(spark, monday, ("s", [1] * 7 * weeks))) for weeks in (1, 4))
    assert short.count("(") == long.count("(")


def test_weekly_statistics_of_odd_rows(spark):
    # Saturday to Monday: two cut weeks around a whole one.
    big, counts = 2 ** 40, [4, 9, 1, 0, 0, 7, 7, 2, 3, 2 ** 28]
    rows = [("s", counts), ("s", counts), (None, [big + c for c in counts]), ("", [0] * 10)]
    expected = []
    for state, daily in rows:
        for start, days in ((dt.date(2020, 2, 24), daily[:2]), (dt.date(2020, 3, 2), daily[2:9]), (dt.date(2020, 3, 9), daily[9:])):
            expected.append((str(state), start, max(days), min(days), sum(days) / len(days), pytest.approx(pstdev(days)), len(days)))
    stats = _weekly(spark, dt.date(2020, 2, 29), *rows)
    found = [(str(r.state), r.week_start, r.max_value, r.min_value, r.avg_value, r.dev_std, r.days) for r in stats.collect()]
    assert sorted(found, key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])
    assert stats.columns == ["state", "week_start", "week", "max_value", "min_value", "avg_value", "dev_std", "days"]


def test_few_rows_are_left_to_rank(spark):
    trends = spark.range(20_000).selectExpr("id % 2 AS week", "concat('s', id) AS state", "'land' AS country", "CAST(id AS DOUBLE) AS slope")
    left = [r.slope for r in contenders(trends, "week", 5).collect()]
    assert set(range(19_990, 20_000)) <= set(left) and len(left) < 100
    assert contenders(trends.where("slope < 6"), "week", 5).count() == 6
