from countertrends.plans.delivery import compare_records, deliver_and_verify_exports


def test_lost_changed_and_extra_records_are_counted(spark):
    sent = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (3, "c")], "k int, v string")
    stored = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "x"), (3, "c")], "k int, v string")
    assert tuple(compare_records(sent, stored).first()) == (4, 5, 1, 2)
    assert tuple(compare_records(sent.limit(0), stored.limit(0)).first()) == (0, 0, 0, 0)


def test_everything_arrives_in_any_format(spark, data_root, scratch_dir):
    root = f"{data_root}/sf0.001"
    found = deliver_and_verify_exports(spark, root, f"{scratch_dir}/a").collect()
    assert [(r.store, r.source) for r in found] == [
        ("documents", "weekly_counter_means"), ("documents", "continent_weekly_stats"),
        ("documents", "monthly_trend_clusters"), ("cells", "hbase1")]
    assert all(r.sent == r.stored > 0 and r.missing == r.unexpected == 0 for r in found)
    other = deliver_and_verify_exports(spark, root, f"{scratch_dir}/b", "parquet", None, "json", {"compression": "gzip"})
    assert other.collect() == found
