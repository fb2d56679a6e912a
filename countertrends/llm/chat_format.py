"""Conversations as training text, with a loss mask, in Spark expressions.

Neighbouring turns of one role are merged into one block::

    <|turn|>user<|text|>Hello<|next|>Are you there?<|end|>
    <|turn|>assistant<|text|>Yes.<|end|>

Control strings inside roles and texts are escaped, so no message can open
or close a turn: a backslash is put after the first character of each
control string, and after each backslash.  ``unescape`` reverses that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"

# The first characters of this template's control strings and of other
# common templates': <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
_CONTROL = r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_CONTROL), F.lit(r"$0\\"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"([\\<\[])\\"), F.lit("$1"))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows are
    taken by ``turn``, null first, and by role and text where turns repeat;
    repeated rows all count.  A null role or text counts as empty, and a
    null ``conv_id`` is a conversation of its own.  ``loss_spans`` lists the
    start (from 1) and length, in code points, of each text of
    ``loss_role``; other columns are not read.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    ordered = filled.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        opening = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        before = F.get(F.col("turns"), i - 1)["role"]
        head = (F.when(i == 0, opening).when(before == turn["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), opening)))
        return F.struct(head.alias("head"), escape(turn["text"]).alias("body"),
                        (turn["role"] == loss_role).alias("loss"))

    pieces = ordered.select("conv_id", F.transform("turns", piece).alias("pieces"))
    spans = F.expr("""
        aggregate(pieces, named_struct('at', 1L, 'spans', cast(array() AS array<struct<start: bigint, chars: bigint>>)),
            (done, p) -> named_struct(
                'at', done.at + length(p.head) + length(p.body),
                'spans', if(p.loss, concat(done.spans, array(named_struct(
                    'start', done.at + length(p.head), 'chars', cast(length(p.body) AS bigint)))), done.spans)),
            done -> done.spans)""")
    written = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "")
    return pieces.select("conv_id", F.concat(written, F.lit(END)).alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of (role, text) structs."""
    blocks = F.split(formatted, r"<\|end\|>\n")
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turns_of(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring(block, len(TURN) + 1, 2**31 - 1), TEXT, 1))
        texts = F.split(F.split(block, r"<\|text\|>")[1], r"<\|next\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int"), s["chars"].cast("int"))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and summarise what can be read back from the result.

    ``n_turns`` and ``turns_sha256`` cover each turn as role, newline, text,
    newline; ``loss_chars`` and ``loss_sha256`` cover the texts under the
    loss mask without separators; ``formatted_chars`` is the length of the
    formatted text.  Lengths are in code points.
    """
    read = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("bigint").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
