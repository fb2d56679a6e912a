from pyspark.sql import functions as F

import corpus_pipeline
from rows import odd_docs


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    total = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns and dict(kept.dtypes) == dict(docs.dtypes)
        assert 0.7 * total < kept.count() <= total, name
    assert corpus_pipeline.run(spark, root).where("restored AND n_tokens > 0").count() > 0.6 * total


def test_stages_take_odd_and_empty_tables(spark, data_root):
    root = f"{data_root}/odd"
    docs = odd_docs(spark).selectExpr("doc_id", "text", "key AS lang", "key AS source", "1L AS n_chars", "'x' AS own")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() > 0, name
        assert stage(spark, docs.limit(0), root).count() == 0, name


def test_one_of_many_copies_keeps_its_text(spark, data_root):
    root = f"{data_root}/sf0.01"
    text = "The river rose in spring.\nBoats lay along the old harbour wall until noon.\nNobody came to fetch them."  # made up
    others = spark.read.parquet(f"{root}/documents.parquet").where("source = 'src0'")
    copies = others.crossJoin(spark.range(3).withColumnRenamed("id", "copy")).withColumns({
        "doc_id": F.expr("1000000 + 3 * doc_id + copy").cast(others.schema["doc_id"].dataType), "text": F.lit(text)}).drop("copy")
    docs = others.union(copies)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
    assert [r.text for r in docs.where("doc_id >= 1000000").collect()] == [text]


def test_rows_with_missing_and_repeated_ids_are_judged_by_their_own_text(spark, data_root):
    root = f"{data_root}/sf0.01"
    item = spark.read.parquet(f"{root}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    clean = "Made up for this test: a grey heron stood by the pond and waited for the rain to stop."
    docs = spark.createDataFrame([(None, item), (1, item), (1, clean), (2, clean), (2, clean), (None, clean)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, root)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, clean), (1, clean), (2, clean), (2, clean)]
    kept = corpus_pipeline.drop_near_duplicates(spark, kept, root)
    assert [tuple(r) for r in kept.collect()] == [(1, clean)]
