import datetime as dt

import pytest

from countertrends.plans import clusters, continents, panel
from fixtures import PANEL_LABELS, REGION_ROWS, panel_rows, write_tables


@pytest.fixture()
def tables(spark, scratch_dir):
    return write_tables(spark, scratch_dir, panel=panel_rows(), regions=REGION_ROWS)


def _by_area(df, col):
    return {(r["state"], r["country"]): r[col] for r in df.collect()}


def test_daily_increments_clamp_falls(spark, tables):
    daily = panel.panel_daily_increments(spark, tables)
    series = {}
    for r in daily.orderBy("pos").collect():
        series.setdefault((r["state"], r["country"]), []).append(r["daily"])
    assert series == {
        ("north", "atlantis"): [1, 2, 3, 4, 5],
        ("south", "atlantis"): [5, 5, 0, 4, 0],
        ("borduria", "borduria"): [0, 0, 2, 4, 8],
        ("carpa upper", "carpa upper"): [2, 2, 2, 2, 2],
        ("dorne*", "dorne*"): [0, 3, 6, 9, 12],
    }


def test_entities_count_repeats(spark, tables):
    rows = {(r.state, r.country): (r.raw_rows, r.distinct_rows, r.country_level)
            for r in panel.panel_entities(spark, tables).collect()}
    assert rows[("north", "atlantis")] == (2, 1, False)
    assert rows[("borduria", "borduria")] == (1, 1, True)


def test_whole_series_slopes(spark, tables):
    slopes = _by_area(panel.state_trends(spark, tables), "slope")
    assert slopes[("dorne*", "dorne*")] == pytest.approx(3.0)
    assert slopes[("borduria", "borduria")] == pytest.approx(2.0)
    assert slopes[("north", "atlantis")] == pytest.approx(1.0)
    assert slopes[("carpa upper", "carpa upper")] == pytest.approx(0.0)
    assert slopes[("south", "atlantis")] == pytest.approx(-1.1)


def test_top_two_per_month_breaks_ties_by_name(spark, tables):
    top = panel.top_trends_per_month(spark, tables, k=2).orderBy("month_start", "rank").collect()
    assert [(r.month, r.rank, r.state) for r in top] == [
        (1, 1, "dorne*"), (1, 2, "north"), (2, 1, "borduria"), (2, 2, "dorne*")]


def test_unmatched_area_keeps_its_slot(spark, tables):
    rows = continents.top_trends_with_continent(spark, tables, k=3).collect()
    assert sorted((r["rank"], r["state"], r["continent"]) for r in rows) == [
        (2, "borduria", "west"), (3, "north", "east")]


def test_continent_stats_truncated(spark, tables):
    stats = continents.continent_weekly_stats_frame(spark, tables, k=3).collect()
    got = {(r.continent, r.week): (r.max_value, r.min_value, r.avg_value, r.dev_std) for r in stats}
    assert got[("east", "W5")] == (4, 1, 2.0, pytest.approx(1.224744871391589))
    assert got[("east", "W6")] == (5, 5, 5.0, 0.0)
    assert got[("west", "W5")] == (4, 0, 1.0, pytest.approx(1.7320508075688772))
    assert got[("west", "W6")] == (8, 8, 8.0, 0.0)


def test_continent_stats_all_ranked(spark, tables):
    stats = continents.continent_weekly_stats_frame(spark, tables, k=100).collect()
    got = {(r.continent, r.week): (r.max_value, r.min_value, r.avg_value, r.dev_std) for r in stats}
    assert got[("east", "W5")] == (8, 3, 6.0, pytest.approx(1.8708286933869707))
    assert got[("west", "W5")] == (6, 2, 3.0, pytest.approx(1.7320508075688772))
    assert got[("west", "W6")] == (10, 10, 10.0, 0.0)


def test_corrections_report_falls(spark, tables):
    rows = panel.panel_corrections(spark, tables).collect()
    assert [(r.state, r.day, r.previous, r.current, r.fall) for r in rows] == [
        ("south", dt.date(2020, 2, 1), 10, 8, 2)]


def test_validation_flags_bad_cells(spark, scratch_dir):
    rows = panel_rows() + [("Bad", "Atlantis", 0.0, 0.0, 1, None, -3, 4, 5)]
    tables = write_tables(spark, scratch_dir, panel=rows)
    bad = sorted((r.kind, r.label, r.value) for r in panel.validate_panel(spark, tables).collect())
    assert bad == [("cell", PANEL_LABELS[1], None), ("cell", PANEL_LABELS[2], -3)]
    with pytest.raises(ValueError):
        panel.panel_series(spark, tables, validate=True)


def test_months_and_axis(spark, tables):
    months = [(r.month_start, r.days) for r in panel.months_present(spark, tables).orderBy("month_start").collect()]
    assert months == [(dt.date(2020, 1, 1), 2), (dt.date(2020, 2, 1), 3)]
    axis = panel.panel_date_axis(spark, tables).orderBy("pos").collect()
    assert [(r.pos, r.week, r.day_of_month) for r in axis] == [
        (0, "W5", 30), (1, "W5", 31), (2, "W5", 1), (3, "W5", 2), (4, "W6", 3)]


def test_seeds_spread_over_ranks(spark, tables):
    seeds = clusters.trend_cluster_seeds(spark, tables).orderBy("month_start", "cluster").collect()
    # January: 5 points, ranks 1, 2, 3, 5 -> slopes 3, 1, 0, 0
    jan = [r.centroid for r in seeds if r.month == 1]
    assert jan == pytest.approx([3.0, 1.0, 0.0, 0.0])


def test_weekly_statistics_per_area(spark, tables):
    # The first four days end one ISO week; the fifth starts the next.
    rows = {(r.state, r.week_start): (r.max_value, r.min_value, r.avg_value, r.dev_std, r.days)
            for r in panel.state_weekly_stats(spark, tables).collect()}
    first, second = dt.date(2020, 1, 27), dt.date(2020, 2, 3)
    assert len(rows) == 10
    assert rows[("north", first)] == (4, 1, 2.5, pytest.approx(1.25 ** 0.5), 4)
    assert rows[("south", first)] == (5, 0, 3.5, pytest.approx(4.25 ** 0.5), 4)
    assert rows[("south", second)] == (0, 0, 0.0, 0.0, 1)


def test_weekly_slopes_and_country_totals(spark, tables):
    slopes = {r.state: r.slope for r in panel.weekly_state_trends(spark, tables).collect() if r.days == 4}
    assert slopes == pytest.approx({"north": 1.0, "south": -0.8, "borduria": 1.4, "carpa upper": 0.0, "dorne*": 3.0})
    totals = panel.country_daily_totals(spark, tables).where("country = 'atlantis'").orderBy("day").collect()
    assert [(r.total, r.areas) for r in totals] == [(6, 2), (7, 2), (3, 2), (8, 2), (5, 2)]


def test_rank_of_all_areas(spark, tables):
    slopes = _by_area(panel.top_trends(spark, tables), "slope")
    assert sorted(slopes, key=slopes.get, reverse=True) == [
        ("dorne*", "dorne*"), ("borduria", "borduria"), ("north", "atlantis"), ("carpa upper", "carpa upper"), ("south", "atlantis")]


def test_library_clusters_of_all_areas_agree_with_those_of_the_top(spark, tables):
    # Five areas are all within each month's top points.
    top = {(r.month_start, r.state): r.cluster for r in clusters.monthly_trend_clusters_ml(spark, tables).collect()}
    every = {(r.month_start, r.state): r.cluster for r in clusters.predict_clusters_ml(spark, tables).collect()}
    assert every == top and len({state for _, state in every}) == 5
