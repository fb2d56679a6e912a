import os

from tokenizers import Tokenizer

from countertrends.llm.token_counts import REMEMBERED_CHARS, TokenCounter, token_counts
from rows import by_id, odd_docs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_whole_text_encoding(spark, data_root):
    special = spark.createDataFrame([(100, "end<|endoftext|> <|startoftext|>x é ́a b ΑΣ Σ")], "doc_id bigint, text string")
    docs = odd_docs(spark).select("doc_id", "text").union(special).union(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("doc_id + 1000", "text"))
    tokenizer = Tokenizer.from_file(PATH)
    found = by_id(token_counts(docs, PATH, limit=500))
    for row in docs.collect():
        text = row.text or ""
        n = len(tokenizer.encode(text, add_special_tokens=False))
        assert tuple(found[row.doc_id]) == (row.doc_id, len(text.encode()), n, n > 500), text[:80]


def test_empty_table(spark):
    assert token_counts(odd_docs(spark).limit(0), PATH).collect() == []


def test_long_strings_are_not_remembered():
    counter = TokenCounter(PATH)
    assert counter.count(["short " + "ab" * 500] * 2) == counter.count(["short " + "ab" * 500] * 2)
    assert counter.lengths and max(map(len, counter.lengths)) <= REMEMBERED_CHARS
