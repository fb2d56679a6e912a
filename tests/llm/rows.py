"""Small made-up document tables for the corpus tests."""

ODD_TEXTS = [
    "", None, " ", "\n\n", "one", "One two", "one  two\n", "The cat sat on the mat. The cat sat.", "ÉTÉ été ça — 日本語",
    "a" * 3000, "x y " * 4000, "tab\tand\x1cseparator\r\nend", "The cat sat on the mat. The cat sat.", None,
]


def odd_docs(spark):
    """Nulls, blanks, repeats and very long texts, beside columns named like results."""
    rows = [(i, text, "x", None, 1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, kept boolean, n_words int")


def by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}
