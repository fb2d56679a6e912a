"""Rows without an area or a country keep their place in the reports; all rows are made up."""

import datetime as dt

from countertrends.plans import counters, panel
from countertrends.streaming import counters as streams
from compare import same_rows, spark_rows
from fixtures import feed_row, write_tables


def feed_without_area(spark, folder):
    rows = [feed_row(f"2020-12-{day}T18:00:00", area, str(day), "9", dt.datetime(2020, 12, day, 19))
            for day in (21, 22, 24, 28) for area in (None, "AR1")]
    return write_tables(spark, folder, feed=rows)


def test_feed_gaps_and_weekly_stream(spark, scratch_dir):
    tables = feed_without_area(spark, scratch_dir)
    assert {(r.area, r.missing_days, r.gaps) for r in counters.counter_feed_gaps(spark, tables).collect()} == {(None, 4, 2), ("AR1", 4, 2)}
    weeks, stream = counters.weekly_counter_means(spark, tables), streams.weekly_counter_means_stream(spark, tables)
    assert same_rows(spark_rows(stream), spark_rows(weeks.select(*stream.columns))) is None and stream.count() == 4
    revisions = counters.weekly_means_revisions(spark, tables).collect()
    assert {(r.area, r.run.isoformat(), r.change) for r in revisions} == {
        (area, run, "new") for area in (None, "AR1") for run in ("2020-12-28", "2021-01-04")}


def test_panel_entities(spark, scratch_dir):
    tables = write_tables(spark, scratch_dir, panel=[("a", None, 0.0, 0.0, 1, 1, 1, 1, 1), ("a", "b", 0.0, 0.0, 1, 1, 1, 1, 1)])
    assert panel.panel_entities(spark, tables).count() == panel.state_trends(spark, tables).count() == 2
