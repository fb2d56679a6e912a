import os
import random

from sentencepiece import SentencePieceProcessor

from countertrends.llm.sentencepieces import REMEMBERED_CHARS, PieceCodec, sentencepiece_tokens
from rows import by_id, odd_docs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(spark, data_root):
    model = SentencePieceProcessor(model_file=PATH)
    docs = odd_docs(spark).select("doc_id", "text").union(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").selectExpr("doc_id + 1000", "text"))
    found = by_id(sentencepiece_tokens(docs, PATH))
    for row in docs.collect():
        ids = model.encode(row.text or "")
        assert (found[row.doc_id].token_ids, found[row.doc_id].n_tokens) == (ids, len(ids)), (row.text or "")[:80]
        assert found[row.doc_id].restored


def test_random_strings_equal_the_library():
    model, codec = SentencePieceProcessor(model_file=PATH), PieceCodec(PATH)
    rng = random.Random(4)
    alphabets = ["ab ", "the in on er ", "aA\n =/.-", "日本語 éß\U0001F600x", "0123456789 ", "abcdefghijklmnopqrstuvwxyz     "]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 60))) for _ in range(4000)]
    found = codec.encode(texts)
    for text, ids in zip(texts, found):
        assert ids.tolist() == model.encode(text), repr(text)
        assert codec.decode(ids.tolist()) == text


def test_empty_table(spark):
    assert sentencepiece_tokens(odd_docs(spark).limit(0), PATH).collect() == []


def test_long_strings_are_not_remembered():
    codec = PieceCodec(PATH)
    first, again = (codec.encode(["short " + "ab" * 500])[0].tolist() for _ in range(2))
    assert first == again and codec.known and max(map(len, codec.known)) <= REMEMBERED_CHARS
