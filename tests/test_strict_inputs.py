"""Inputs that must fail or be read exactly; all rows are made up for the tests."""

import os

import pytest

from countertrends.functions.parsing import int_or_zero, report_day
from countertrends.plans import exports
from countertrends.sources import panel as P
from countertrends.sources.results import to_line
from countertrends.streaming import counters, relay


def panel(spark, cells, labels=("d_2020_01_30", "d_2020_01_31")):
    columns = ", ".join(f"`{label}` bigint" for label in labels)
    return spark.createDataFrame([("a", "b", 0.0, 0.0, *cells)], f"state string, country string, lat double, lon double, {columns}")


@pytest.mark.parametrize("cells", [(5, None), (None, 5), (-1, 3)])
def test_null_and_negative_cells_fail_the_load(spark, cells):
    with pytest.raises(Exception, match="null or negative"):
        P.merge_areas(panel(spark, cells)).collect()
    assert [r.kind for r in P.panel_violations(panel(spark, cells)).collect()] == ["cell"]


@pytest.mark.parametrize("labels", [("1/30/20", "1/31/20"), ("d_2020_01_30", "d_2020_02_01"), ("d_2020_01_30", "d_2020_01_31\n")])
def test_other_labels_are_violations(spark, labels):
    assert "label" in {r.kind for r in P.panel_violations(panel(spark, (1, 2), labels)).collect()}


def test_trailing_line_feeds_are_not_digits_or_times(spark):
    row = spark.createDataFrame([("12\n", "2020-02-24T18:00:00\n", "12", "2020-02-24T18:00:00")], "a string, b string, c string, d string").select(
        int_or_zero("a"), report_day("b").isNull(), int_or_zero("c"), report_day("d").isNotNull()).first()
    assert tuple(row) == (0, True, 12, True)


def test_message_lines_keep_their_fields(spark):
    row = spark.createDataFrame([(" a ", "", None, 1.5, 7)], "a string, b string, c string, d double, e bigint")
    assert row.select(to_line(row.columns)).first()[0] == " a ,,,1.5,7"


@pytest.mark.parametrize("name, stream", [("counter_feed", counters.table_stream), ("topic_messages", relay.topic_stream)])
def test_streams_read_tables_of_several_files(spark, data_root, scratch_dir, name, stream):
    table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    table.repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for folder in (scratch_dir, f"{data_root}/sf0.001"):
        query = stream(spark, folder).writeStream.format("memory").queryName(f"t{os.urandom(4).hex()}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(query.name).count() == table.count()


@pytest.mark.parametrize("export", [
    exports.export_counter_means_documents, exports.export_continent_stats_documents, exports.export_trend_cluster_documents])
def test_a_second_export_appends_to_the_collection(spark, data_root, monkeypatch, scratch_dir, export):
    monkeypatch.setattr(exports, "work_dir", lambda spark: scratch_dir)
    first, second = (export(spark, f"{data_root}/sf0.001").count() for _ in range(2))
    (collection,) = os.listdir(f"{scratch_dir}/collections")
    assert first == second > 0
    assert spark.read.json(f"{scratch_dir}/collections/{collection}").count() == 2 * first
