import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from countertrends.llm.exact_duplicates import bucket_directory, exact_duplicates
from rows import odd_docs


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for d in g)


@pytest.mark.parametrize("bucket_entries", [1, 100_000])
def test_matches_grouping_by_text(spark, bucket_entries):
    docs = odd_docs(spark)
    found = exact_duplicates(docs, bucket_entries=bucket_entries)
    assert sorted(map(tuple, found.collect())) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table(spark):
    assert exact_duplicates(odd_docs(spark).limit(0)).collect() == []


def test_directory_splits_only_overfull_buckets(spark):
    # Half of the made-up keys start with bit 0 and spread out, the others are one key with bit 1.
    keys = spark.range(64).select(F.shiftleft("id", 57).alias("key")).union(spark.range(64).select(F.lit(-1).cast("bigint")))
    found = bucket_directory(keys, bucket_entries=16, bits=8).collect()
    assert sorted({r.bucket for r in found}) == [0, 32, 64, 96, 128]
