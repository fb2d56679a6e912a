"""Streams fed in several files, stopped and restarted from their checkpoints."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from countertrends.plans import counters
from countertrends.plans.messages import decode_messages
from countertrends.sources import counters as C
from countertrends.streaming import counters as S
from countertrends.streaming import archive, keyed_table, relay, serving


def _split(df, column, parts, folder):
    """Write ``df`` as ``parts`` files in ``column`` order (arrival order)."""
    # The test inputs are a few hundred rows; one ordered window is fine here.
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(1, parts + 1)]


def test_latest_stream_survives_restart(spark, data_root, scratch_dir):
    feed = spark.read.parquet(f"{data_root}/sf0.001/counter_feed.parquet")
    parts = _split(feed, "received_at", 6, f"{scratch_dir}/parts")
    inbox, table, checkpoint, weekly = (f"{scratch_dir}/{x}" for x in ("inbox", "latest", "cp", "weekly"))
    for start, stop in ((0, 2), (2, 3), (3, 6)):
        for p in parts[start:stop]:
            spark.read.parquet(p).write.mode("append").parquet(inbox)
        query = S.start_latest(S.feed_stream(spark, inbox, feed.schema, max_files_per_trigger=1),
                               table, checkpoint, weekly, compact_every=2)
        query.awaitTermination()
    assert keyed_table.newest_snapshot(spark, table)[0] == keyed_table.newest_snapshot(spark, weekly)[0] == 3
    got = keyed_table.read_current(spark, table, ["area", "day"], S.LATEST_VALUES, layout=S.LATEST_LAYOUT)
    want = counters.latest_reports(C.load_counters(feed))
    assert same_rows(spark_rows(got), spark_rows(want.select(*got.columns))) is None
    weeks = keyed_table.read_current(spark, weekly, ["area", "week_start"], S.WEEKLY_VALUES)
    want_weeks = counters.weekly_counter_means_frame(feed)
    assert same_rows(spark_rows(weeks), spark_rows(want_weeks.select(*weeks.columns))) is None


def test_relay_survives_restart_without_duplicates(spark, data_root, scratch_dir):
    msgs = spark.read.parquet(f"{data_root}/sf0.001/topic_messages.parquet")
    parts = _split(msgs, "timestamp", 4, f"{scratch_dir}/parts")
    inbox, store, checkpoint = (f"{scratch_dir}/{x}" for x in ("inbox", "t", "cp"))
    for start, stop in ((0, 1), (1, 4)):
        for p in parts[start:stop]:
            spark.read.parquet(p).write.mode("append").parquet(inbox)
        relay.start_relay(relay.message_stream(spark, inbox, msgs.schema, max_files_per_trigger=1),
                          store, checkpoint).awaitTermination()
    cells = relay.read_store(spark, store)
    want = relay.cells(msgs).distinct()
    assert cells.count() == cells.select("row_key").distinct().count()
    assert same_rows(spark_rows(cells), spark_rows(want.select(*cells.columns))) is None


def test_relay_into_another_format_survives_a_stop_during_compaction(spark, data_root, scratch_dir, monkeypatch):
    msgs = spark.read.parquet(f"{data_root}/sf0.001/topic_messages.parquet")
    parts = _split(msgs, "timestamp", 5, f"{scratch_dir}/parts")
    inbox, store, checkpoint = (f"{scratch_dir}/{x}" for x in ("inbox", "t", "cp"))

    def run():
        stream = relay.message_stream(spark, inbox, msgs.schema, max_files_per_trigger=1)
        relay.start_relay(stream, store, checkpoint, fmt="orc", options={"compression": "zlib"}, compact_every=2).awaitTermination()

    for p in parts:
        spark.read.parquet(p).write.mode("append").parquet(inbox)
    with monkeypatch.context() as patch:
        # The snapshot is written, but the job stops before it is listed.
        patch.setattr(keyed_table, "_LISTED", "broken")
        with pytest.raises(StreamingQueryException):
            run()
    assert keyed_table.newest_snapshot(spark, store) is None
    run()
    assert keyed_table.newest_snapshot(spark, store)[0] == 3
    got, want = relay.read_store(spark, store, "orc"), relay.cells(msgs).distinct()
    assert same_rows(spark_rows(got), spark_rows(want.select(*got.columns))) is None


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_archive_keeps_messages_as_delivered(spark, scratch_dir, fmt):
    moment = datetime(2020, 5, 7, 12, 0, 0, 123457)
    texts = ["", None, " a ", 'x,"y"\r\nz\\', "È\u2028", "null", "="]  # made-up keys and values
    rows = [(topic, 1, i, text, texts[-i], moment) for topic in ("T", "t", "t ") for i, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string, timestamp timestamp")
    for _ in range(2):  # the second run delivers everything again
        messages.repartition(3).write.mode("append").parquet(f"{scratch_dir}/inbox")
        stream = relay.message_stream(spark, f"{scratch_dir}/inbox", messages.schema, max_files_per_trigger=2)
        archive.start_archive(stream, f"{scratch_dir}/a", f"{scratch_dir}/cp", fmt, compact_every=2).awaitTermination()
    assert sorted(map(str, archive.read_archive(spark, f"{scratch_dir}/a", fmt).collect())) == sorted(map(str, messages.collect()))


def test_feed_streams_read_a_folder_of_files(spark, data_root, scratch_dir):
    feed = spark.read.parquet(f"{data_root}/sf0.001/counter_feed.parquet")
    feed.repartition(3).write.parquet(f"{scratch_dir}/counter_feed.parquet")
    latest = S.counter_feed_latest_stream(spark, scratch_dir)
    want = counters.latest_reports(C.load_counters(feed))
    assert same_rows(spark_rows(latest), spark_rows(want.select(*latest.columns))) is None
    weeks = S.weekly_counter_means_stream(spark, scratch_dir)
    want = counters.weekly_counter_means_frame(feed)
    assert same_rows(spark_rows(weeks), spark_rows(want.select(*weeks.columns))) is None


def test_serving_table_keeps_the_newest_figures(spark, data_root, scratch_dir):
    messages = spark.read.parquet(f"{data_root}/sf0.001/topic_messages.parquet")
    parts = _split(messages, F.xxhash64("partition", "offset"), 4, f"{scratch_dir}/parts")
    inbox, table, checkpoint = (f"{scratch_dir}/{x}" for x in ("inbox", "figures", "cp"))
    for start, stop in ((0, 1), (1, 4)):
        for p in parts[start:stop]:
            spark.read.parquet(p).write.mode("append").parquet(inbox)
        stream = relay.message_stream(spark, inbox, messages.schema, max_files_per_trigger=1)
        serving.start_serving(stream, table, checkpoint, compact_every=2).awaitTermination()
    assert keyed_table.newest_snapshot(spark, table)[0] == 1
    want = {}
    for r in decode_messages(messages, keep=("timestamp",)).collect():
        subject = {"weekly": r.week, "continent": f"{r.continent},{r.week}", "cluster": f"{r.month},{r.state}"}.get(r.kind)
        row = ((r.timestamp, r.offset, r.partition), tuple(r[c] for c in serving.FIGURES))
        if subject is not None:
            want[r.kind, subject] = max(want.get((r.kind, subject), row), row, key=lambda x: x[0])
    got = {(r.kind, r.subject): (r.published, tuple(r[c] for c in serving.FIGURES))
           for r in serving.read_serving(spark, table).collect()}
    assert got == {key: (order[0], figures) for key, (order, figures) in want.items()} and got
