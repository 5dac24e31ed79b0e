"""Chat formatting by prefix-target expansion.

A conversation becomes one string of marked turns. Every assistant turn gives
one training example: the string up to the end of that reply, where only the
reply counts for the loss. Examples of a conversation are prefixes of one
string, so an example is kept as its reply and the length of the context before
it, and takes no more room than the turn itself. All work is built-in Spark
expressions.

A turn is written ``<|role|>text<|/|>`` and a line break. Roles are URL-encoded.
Where a text holds ``<|`` itself, also with backslashes between, one more
backslash is put in, so that a mark never occurs inside a text and texts can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "<|/|>\n"
#: Turns handled in one go. A step copies the positions before it and a cut counts characters from
#: the start, so one pass over a very long conversation would take its length squared.
_BLOCK = 256


def _blocks(items: Column) -> Column:
    """``items`` in arrays of at most ``_BLOCK``."""
    firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(_BLOCK))).otherwise(F.array().cast("array<int>"))
    return F.transform(firsts, lambda i: F.slice(items, i, F.lit(_BLOCK)))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, key: str = "conv_id", trained: str = "assistant") -> DataFrame:
    """One row per conversation: ``key``, ``text`` and ``replies``.

    ``turns`` has ``turn``, ``role`` and ``text``; other columns are ignored.
    ``replies`` lists where the trained role's texts start and end in ``text``,
    in code points. Turns go by ``turn`` (nulls first), ties by role and text;
    repeated rows are repeated turns. A null role or text counts as empty, and
    rows with a null key form one conversation.
    """
    empty = F.lit("")
    rows = turns.select(key, F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")).alias("turn"))
    turn = lambda t: F.struct(
        F.concat(F.lit("<|"), F.url_encode(t["role"]), F.lit("|>")).alias("head"), escape(t["text"]).alias("body"), (t["role"] == trained).alias("trained")
    )
    # The turns of one conversation become one string, so they have to meet in one row.
    marked = rows.groupBy(key).agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(key, F.transform("turns", turn).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("replies"))

    def step(state: Column, t: Column) -> Column:
        begin = state["at"] + F.char_length(t["head"])
        end = begin + F.char_length(t["body"])
        reply = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(_END)).alias("at"), F.when(t["trained"], F.concat(state["replies"], reply)).otherwise(state["replies"]).alias("replies"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["replies"], lambda r: F.struct((r["start"] + state["at"]).alias("start"), (r["end"] + state["at"]).alias("end")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["replies"], moved).alias("replies"))

    return marked.select(
        key,
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(_END))), "").alias("text"),
        F.aggregate(F.transform(_blocks(F.col("turns")), lambda b: F.aggregate(b, start, step)), start, join)["replies"].alias("replies"),
    )


def reply_targets(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per reply: ``key, example, context_chars, target``.

    An example is the first ``context_chars`` characters of the conversation's
    ``text``, without loss, and then ``target``, the reply that is trained.
    """

    def cut(replies: Column) -> Column:
        first, last = F.get(replies, F.lit(0))["start"], F.element_at(replies, -1)["end"]
        part = F.substring(F.col("text"), first + 1, last - first)
        # A one-element array names the part, so that it is cut once.
        each = lambda p: F.transform(replies, lambda r: F.struct(r["start"].alias("context_chars"), F.substring(p, r["start"] - first + 1, r["end"] - r["start"]).alias("target")))
        return F.get(F.transform(F.array(part), each), F.lit(0))

    targets = F.flatten(F.transform(_blocks(F.col("replies")), cut))
    return formatted.select(key, F.posexplode(targets).alias("example", "reply")).select(key, "example", "reply.context_chars", "reply.target")


def reply_examples(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per reply: ``key, example, text, loss_start, loss_end``, each with its whole context.

    ``text`` is everything up to the end of the reply; the loss counts only
    from ``loss_start`` to ``loss_end``, which is the reply itself. The rows of
    a conversation take its length squared; ``reply_targets`` holds the same
    examples without repeating their contexts.
    """
    exploded = formatted.select(key, F.col("text").alias("all"), F.posexplode("replies").alias("example", "reply"))
    return exploded.select(key, "example", F.substring(F.col("all"), F.lit(1), F.col("reply.end")).alias("text"), F.col("reply.start").alias("loss_start"), F.col("reply.end").alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.split(text, r"<\|/\|>\n")

    def turn(piece: Column) -> Column:
        head = F.locate("|>", piece)
        return F.struct(F.url_decode(F.substring(piece, F.lit(3), head - 3)).alias("role"), unescape(F.substring(piece, head + 2, F.char_length(piece))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def read_replies(targets: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, replies``: the texts under the loss of all examples of a conversation, in order."""
    listed = targets.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("example", unescape(F.col("target")).alias("text")))).alias("replies"))
    return listed.select(key, F.col("replies.text").alias("replies"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the examples and sum up what was read.

    Lets a run be compared with its input without moving the texts.
    """
    formatted = format_conversations(turns)
    replies = read_replies(reply_targets(formatted)).select(F.col("conv_id").alias("__conv"), F.array_join("replies", "").alias("loss"))
    read = formatted.join(replies, F.col("conv_id").eqNullSafe(F.col("__conv")), "left").select("conv_id", "text", F.coalesce("loss", F.lit("")).alias("loss"), read_turns(F.col("text")).alias("turns"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )
