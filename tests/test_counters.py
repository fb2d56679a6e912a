import datetime as dt

import pytest

from countertrends.plans import counters
from fixtures import counter_edge_feed, feed_row, write_tables


@pytest.fixture()
def tables(spark, scratch_dir):
    return write_tables(spark, scratch_dir, feed=counter_edge_feed())


def test_header_and_bad_dates_are_set_apart(spark, tables):
    raw = len(counter_edge_feed())
    kept = counters.drop_header_rows(spark, tables).count()
    quarantined = counters.quarantine_counter_rows(spark, tables).count()
    loaded = counters.load_counters(spark, tables).count()
    assert kept == raw - 1
    assert quarantined == 2
    assert loaded == kept - quarantined


def test_latest_report_wins_and_repeats_are_counted(spark, tables):
    rows = {r.day: (r.healed, r.swabs, r.reports) for r in counters.counter_feed_latest(spark, tables).collect()}
    assert rows[dt.date(2021, 1, 1)] == (12, 200, 2)
    assert rows[dt.date(2021, 1, 3)] == (20, 300, 2)
    assert rows[dt.date(2021, 1, 4)] == (0, 330, 1)


def test_calendar_increments(spark, tables):
    got = {r.day: (r.healed_inc, r.swabs_inc) for r in counters.counter_daily_increments(spark, tables).collect()}
    assert got == {
        dt.date(2020, 12, 30): (10, 100), dt.date(2020, 12, 31): (4, 60),
        dt.date(2021, 1, 1): (-2, 40), dt.date(2021, 1, 3): (20, 300),
        dt.date(2021, 1, 4): (-20, 30), dt.date(2021, 1, 5): (26, 70),
    }


def test_weekly_means_written_and_read_back(spark, tables):
    rows = counters.weekly_counter_means(spark, tables).orderBy("week_start").collect()
    assert [(r.week, r.healed, r.swabs, r.days) for r in rows] == [("W53", 8.0, 125.0, 4), ("W1", 3.0, 50.0, 2)]


def test_weekly_report_refuses_existing_folder(spark, tables, scratch_dir):
    path = f"{scratch_dir}/means"
    counters.weekly_counter_means(spark, tables, path)
    with pytest.raises(Exception):
        counters.weekly_counter_means(spark, tables, path)


def test_national_means_match_single_area(spark, tables):
    rows = counters.national_weekly_counter_means(spark, tables).orderBy("week_start").collect()
    assert [(r.week, r.healed, r.swabs, r.days) for r in rows] == [("W53", 8.0, 125.0, 4), ("W1", 3.0, 50.0, 2)]


def test_staged_csv_roundtrip_keeps_text(spark, tables):
    staged = counters.stage_counter_feed(spark, tables)
    source = spark.read.parquet(f"{tables}/counter_feed.parquet").select("data", "dimessi_guariti", "tamponi")
    norm = lambda rows: sorted(tuple(v or "" for v in r) for r in rows)  # an empty text reads back as null
    assert norm(staged.collect()) == norm(source.collect())


def test_reporting_gaps(spark, tables):
    row = counters.counter_feed_gaps(spark, tables).collect()[0]
    assert (row.first_day, row.last_day, row.days, row.missing_days, row.gaps) == (
        dt.date(2020, 12, 30), dt.date(2021, 1, 5), 6, 1, 1)


def test_staged_text_keeps_spaces_quotes_and_newlines(spark, scratch_dir):
    # made-up rows with padded, quoted and multi-line text
    rows = [feed_row(" 2020-12-30T18:00:00", "AR1", " 12", "1.0 ", dt.datetime(2021, 1, 1)),
            feed_row('say "hi", twice', "AR1", "a\nb", "", dt.datetime(2021, 1, 1)),
            feed_row(None, "AR1", "n/a", None, dt.datetime(2021, 1, 1))]
    tables = write_tables(spark, scratch_dir, feed=rows)
    staged = counters.stage_counter_feed(spark, tables, f"{scratch_dir}/staged").collect()
    norm = lambda rows: sorted(tuple("" if v is None else v for v in r) for r in rows)
    assert norm(staged) == norm([(r[0], r[5], r[6]) for r in rows])
