"""Topic decoding and audit, exports and library k-means: brute force and round trips.

Messages and tables here are made up for the tests.
"""

import datetime as dt

import pytest

from countertrends.plans import clusters, continents, exports, messages, panel
from countertrends.sources.results import read_result, write_result
from fixtures import REGION_ROWS, counter_edge_feed, panel_rows, write_tables

MESSAGE_SCHEMA = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"


def _t(minutes):
    return dt.datetime(2020, 5, 7) + dt.timedelta(minutes=minutes)


MESSAGES = [
    ("hbase1", 0, 0, "0", "W9,12.5,3100.25,7", _t(0)),
    ("hbase1", 0, 1, "1", "east,W5,4,1,2.0,1.224744871391589", _t(1)),
    ("hbase1", 0, 1, "1", "east,W5,4,1,2.0,1.224744871391589", _t(1)),      # redelivered copy
    ("hbase1", 0, 3, "2", "1,north,0", _t(5)),
    ("hbase1", 0, 4, None, "W1,1.0E7,-3,2", _t(2)),                         # late timestamp
    ("hbase1", 0, 5, "4", "W1,abc,3.0,2", _t(6)),                           # bad double
    ("hbase1", 0, 6, "5", "1,2", _t(7)),                                    # wrong field count
    ("hbase1", 0, 7, "6", None, _t(8)),
    ("hbase1", 1, 10, "0", "x,W5,1,1,1.0,0.0", _t(0)),
    ("hbase1", 1, 11, "1", "2,south,99999999999", _t(1)),                   # int overflow
    ("hbase1-staging", 0, 0, "0", "W9,1.0,2.0,3", _t(0)),
]


@pytest.fixture()
def topic_tables(spark, scratch_dir):
    spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA).coalesce(1).write.parquet(
        f"{scratch_dir}/topic_messages.parquet")
    return scratch_dir


def test_decode_kinds(spark, topic_tables):
    rows = {(r.partition, r.offset): r for r in messages.decode_result_messages(spark, topic_tables).collect()}
    assert len(rows) == 8  # hbase1 messages with a value, one per (partition, offset)
    assert rows[(0, 0)].kind == "weekly" and rows[(0, 0)].days == 7
    assert rows[(0, 1)].kind == "continent" and rows[(0, 1)].dev_std == pytest.approx(1.224744871391589)
    assert rows[(0, 3)].kind == "cluster" and (rows[(0, 3)].month, rows[(0, 3)].state) == (1, "north")
    assert rows[(0, 4)].kind == "weekly" and rows[(0, 4)].healed == 1.0e7 and rows[(0, 4)].swabs == -3.0
    assert [rows[(0, o)].kind for o in (5, 6)] == ["invalid", "invalid"]
    assert rows[(1, 11)].kind == "invalid" and rows[(1, 11)].state is None
    assert (rows[(1, 10)].kind, rows[(1, 10)].continent, rows[(1, 10)].week) == ("continent", "x", "W5")


def _brute_audit(rows):
    out = {}
    for topic, part in {(r[0], r[1]) for r in rows}:
        mine = [r for r in rows if (r[0], r[1]) == (topic, part)]
        offsets = {r[2]: r[5] for r in mine}
        ordered = sorted(offsets)
        late = sum(1 for i, o in enumerate(ordered) if i and offsets[o] < max(offsets[p] for p in ordered[:i]))
        out[(topic, part)] = (len(mine), len(offsets), len(mine) - len(offsets), min(offsets), max(offsets),
                              max(offsets) - min(offsets) + 1 - len(offsets), late,
                              sum(r[3] is None for r in mine), sum(r[4] is None for r in mine))
    return out


def test_delivery_audit_matches_brute_force(spark, topic_tables):
    got = {(r.topic, r.partition): tuple(r)[2:] for r in messages.topic_delivery_audit(spark, topic_tables).collect()}
    assert got == _brute_audit(MESSAGES)


def test_delivery_audit_blocks_do_not_change_result(spark, topic_tables):
    df = spark.read.parquet(f"{topic_tables}/topic_messages.parquet")
    small_blocks = {tuple(r) for r in messages.delivery_audit(df, block=2).collect()}
    assert small_blocks == {tuple(r) for r in messages.delivery_audit(df).collect()}


@pytest.fixture()
def report_tables(spark, scratch_dir):
    return write_tables(spark, scratch_dir, panel=panel_rows(), regions=REGION_ROWS, feed=counter_edge_feed())


def test_publish_keys_and_values(spark, report_tables, scratch_dir):
    sent = exports.publish_results_to_topic(spark, report_tables, f"{scratch_dir}/publish")
    by_source = {}
    for r in sent.collect():
        assert r.topic == "hbase1"
        by_source.setdefault(r.source, []).append(r)
    assert set(by_source) == set(exports.REPORTS)
    for rows in by_source.values():
        assert sorted(int(r.key) for r in rows) == list(range(len(rows)))
    weekly = sorted(by_source["weekly_counter_means"], key=lambda r: int(r.key))
    assert [r.value.split(",")[2] for r in weekly] == ["W53", "W1"]
    stats = {tuple(r) for r in continents.continent_weekly_stats_frame(spark, report_tables).collect()}
    parsed = set()
    for r in by_source["continent_weekly_stats"]:
        c, ws, w, mx, mn, avg, dev = r.value.split(",")
        parsed.add((c, dt.date.fromisoformat(ws), w, int(mx), int(mn), float(avg), float(dev)))
    assert {(a, b, c, d, e, f) for a, b, c, d, e, f, g in parsed} == {tuple(x)[:6] for x in stats}


def test_documents_equal_result(spark, report_tables):
    docs = exports.export_continent_stats_documents(spark, report_tables)
    stats = continents.continent_weekly_stats_frame(spark, report_tables)
    assert docs.columns == ["Continent", "WeekStart", "Week", "MaxValue", "MinValue", "Avg", "DevStd"]
    assert sorted(tuple(r) for r in docs.collect()) == sorted(tuple(r) for r in stats.collect())


def test_run_all_reports_counts(spark, report_tables, scratch_dir):
    out = f"{scratch_dir}/reports"
    counts = {r.result: r.rows for r in exports.run_all_reports(spark, report_tables, out).collect()}
    assert counts["weekly_counter_means"] == 2
    assert counts["monthly_trend_clusters_ml"] == counts["monthly_trend_clusters"]
    with pytest.raises(Exception):
        exports.run_all_reports(spark, report_tables, out)
    lines = exports.read_lines(spark, {n: f"{out}/{n}" for n in exports.REPORTS})
    assert lines.filter("source = 'weekly_counter_means'").count() == 2


def test_ml_clusters_are_slope_intervals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ml = clusters.monthly_trend_clusters_ml(spark, folder)
    top = panel.top_trends_per_month(spark, folder)
    key = lambda r: (r.month_start, r.state, r.country)
    assert sorted(map(key, ml.collect())) == sorted(map(key, top.collect()))
    joined = ml.join(top, ["month_start", "month", "state", "country"]).collect()
    months = {}
    for r in joined:
        months.setdefault(r.month_start, []).append((r["rank"], r.cluster))
    for points in months.values():
        ids = [c for _, c in sorted(points)]
        assert all(0 <= c < 4 for c in ids)
        # 1-D k-means clusters are intervals of the slope order; ids follow descending centres.
        assert ids == sorted(ids)
    assert months


def test_results_keep_empty_null_and_multi_line_texts(spark, scratch_dir):
    rows = [(i, text) for i, text in enumerate(["", None, "a\nb", 'say "x", y', "\\", 'q\\"', " pad ", '""'])]
    write_result(spark.createDataFrame(rows, "id int, name string"), f"{scratch_dir}/r")
    assert sorted(map(tuple, read_result(spark, f"{scratch_dir}/r", "id int, name string").collect())) == rows


def test_reports_and_messages_rank_the_months_once(spark, scratch_dir, monkeypatch):
    tables = write_tables(spark, scratch_dir, panel=panel_rows(), regions=REGION_ROWS, feed=counter_edge_feed())
    calls = []
    top_points = exports.CL.top_points
    monkeypatch.setattr(exports.CL, "top_points", lambda *args: calls.append(1) or top_points(*args))
    exports.run_all_reports(spark, tables)
    assert len(calls) == 1
    exports.publish_results_to_topic(spark, tables)
    assert len(calls) == 2
