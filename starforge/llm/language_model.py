"""A bigram language model over words whose counts lie in a Bloom filter.

Words are ASCII-lower-cased and split at white space, and every text ends in an
end mark that counts as a word. Words and word pairs are counted over the whole
corpus by 64-bit hash. All their counts go into a filter, which tasks get in
blocks of bounded size and read one after the other. Texts are scored by looking
words and pairs up in every block: a pair's share of its first word's count is
mixed with the second word's own share, and words the corpus lacks share the
probability that words seen once suggest.

Beside the model's score each text gets an exact unigram score. Counts of the
commonest words are sent along; only rarer words are joined with the table of
counts, so no common word ever crowds one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.count_filter import CountFilter, bounds, build_segment, count_at
from starforge.llm.texts import lower_ascii, mix, slices, span_hashes, text_bytes, words
from starforge.session import materialize

#: No more words than this can each hold that share of all tokens, so this bounds what is sent of exact counts.
COMMON = 1 << 20
#: Bytes of the filter that are sent, and held by a task, at a time.
BLOCK_BYTES = 1 << 24
#: Bytes of text that are scored at a time. If the filter has several blocks, each is read again for them.
TEXT_BYTES = 1 << 21
PAIR_SHARE = 0.4
_END = np.uint64(0x5851F42D4C957F2D)
_BUFFER = 3_000_000


@dataclass
class WordModel:
    counts: list[Broadcast]
    common: np.ndarray
    common_counts: np.ndarray
    tokens: int
    types: int
    weighed: float
    unseen: float


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end mark, and the text each belongs to."""
    data, offsets = text_bytes(column)
    last = np.arange(len(column))
    if not len(data):
        return np.full(len(last), _END), last
    data = lower_ascii(data)
    starts, ends, owner = words(data, offsets)
    order = np.argsort(np.r_[owner, last], kind="stable")
    return np.r_[span_hashes(data, starts, ends), np.full(len(last), _END)][order], np.r_[owner, last][order]


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; a text's first word follows an end mark."""
    return mix(np.r_[_END, tokens[:-1]] * np.uint64(3) + tokens, 9)


def _summed(items: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(items)
    items, counts = items[order], counts[order]
    first = np.flatnonzero(np.r_[True, items[1:] != items[:-1]]) if len(items) else np.zeros(0, np.int64)
    return items[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(docs: DataFrame, text: str, pairs: bool) -> DataFrame:
    """``item, n``: words or pairs, added up within each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out() -> Iterator[pa.RecordBatch]:
            items, n = _summed(*map(np.concatenate, zip(*held)))
            for at in range(0, len(items), 200_000):
                yield pa.RecordBatch.from_arrays([pa.array(items[at : at + 200_000].view(np.int64)), pa.array(n[at : at + 200_000])], ["item", "n"])
            held.clear()

        for part in slices(batches, "text"):
            tokens, _ = _tokens(part.column("text"))
            found = _pairs(tokens) if pairs else tokens
            held.append(_summed(found, np.ones(len(found), np.int64)))
            if sum(len(h[0]) for h in held) > _BUFFER:
                yield from out()
        if held:
            yield from out()

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "item long, n long")


def _blocks(built: DataFrame) -> list[tuple[int, int]]:
    """First and last segment of each block."""
    blocks, size = [], 0
    for segment, more in sorted(built.select("segment", F.length("bits")).collect()):
        if blocks and size + more <= BLOCK_BYTES:
            blocks[-1], size = (blocks[-1][0], segment), size + more
        else:
            blocks.append((segment, segment))
            size = more
    return blocks


def _send(built: DataFrame, leading: int) -> Broadcast:
    return built.sparkSession.sparkContext.broadcast(CountFilter({row.segment: bytes(row.bits) for row in built.collect()}, leading))


def fit_words(docs: DataFrame, text: str = "text") -> tuple[WordModel, DataFrame]:
    """The model of all texts in ``docs``, and the exact counts of their words as ``item, n``."""
    exact = materialize(_count(docs, text, False).groupBy("item").agg(F.sum("n").alias("n")))
    weight = 1.5 * F.pow(F.lit(2.0), F.floor(F.log2("n"))) - 0.5
    total = exact.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.sum((F.col("n") == 1).cast("long")), F.sum(weight)).first()
    tokens, types, once, weighed = total[0], total[1], total[2] or 0, total[3] or 1.0
    common = exact.where(F.col("n") * COMMON > tokens).toArrow()
    items = common.column("item").to_numpy().view(np.uint64)
    order = np.argsort(items)

    # A segment is named by the leading bits of its items, which keeps sorted items together in the shuffle.
    leading = max(4, (tokens // 300_000).bit_length())
    pairs = _count(docs, text, True).withColumn("word", F.lit(False))
    found = exact.withColumn("word", F.lit(True)).unionByName(pairs)

    def build(key: tuple, table: pa.Table) -> pa.Table:
        word = table.column("word").to_numpy()
        items, n = table.column("item").to_numpy().view(np.uint64), table.column("n").to_numpy()
        (a, na), (b, nb) = _summed(items[word], n[word]), _summed(items[~word], n[~word])
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()), "bits": [build_segment(np.r_[a, b], np.r_[na, nb])]})

    segment = F.shiftrightunsigned("item", 64 - leading).cast("int")
    built = materialize(found.withColumn("segment", segment).groupBy("segment").applyInArrow(build, "segment int, bits binary"))
    counts = [_send(built.where(F.col("segment").between(*ends)), leading) for ends in _blocks(built)]
    unseen = max(once, 1) / max(tokens, 2)
    return WordModel(counts, items[order], common.column("n").to_numpy()[order], tokens, types, float(weighed), min(unseen, 0.5)), exact


def _look_up(blocks: list[Broadcast], items: np.ndarray) -> np.ndarray:
    """The level of each item's count, which one block at most has."""
    level = np.zeros(len(items), np.int64)
    for block in blocks:
        level += block.value.levels(items)
        if len(blocks) > 1:
            # A worker would keep every block that it has read.
            vars(block).pop("_value", None)
    return level


def _log_shares(model: WordModel, blocks: list[Broadcast], tokens: np.ndarray) -> np.ndarray:
    """The model's log10 probability of each token after the one before it.

    A pair counts as its level's least count and the word before it as the greatest, so that
    the shares of all words that may follow add up to 1 at most.
    """
    distinct, back = np.unique(tokens, return_inverse=True)
    found = _look_up(blocks, np.r_[_END, distinct, _pairs(tokens)])
    level, pairs = found[1 : len(distinct) + 1][back], found[len(distinct) + 1 :]
    seen = count_at(level)
    alone = np.where(seen > 0, (1 - model.unseen) * seen / model.weighed, model.unseen)
    before = np.r_[found[:1], level[:-1]]
    after = bounds(pairs)[0] / np.maximum(bounds(before)[1], 1) * (seen > 0)
    return np.log10(np.where(before > 0, PAIR_SHARE * after + (1 - PAIR_SHARE) * alone, alone))


def score_texts(docs: DataFrame, model: WordModel, exact: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, n_known, base_score, score`` for each row.

    ``score`` is the log10 probability of the text under the model;
    ``base_score`` and ``n_known`` come from exact word counts with 0.1 added to
    each. A null text counts as empty, which is one token. Columns not named
    are ignored.
    """
    blocks, shared = model.counts, docs.sparkSession.sparkContext.broadcast(replace(model, counts=[]))
    limits = {"limit": TEXT_BYTES, "rows": 10_000}
    whole = model.tokens + 0.1 * (model.types + 1)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what is known here, and one for each of its rarer words."""
        m = shared.value
        names = ["row", "key", "item", "times", "n_tokens", "n_known", "base", "score"]
        for part in slices(batches, "text", **limits):
            tokens, owner = _tokens(part.column("text"))
            size = part.num_rows
            at = np.minimum(np.searchsorted(m.common, tokens), max(len(m.common) - 1, 0))
            known = m.common[at] == tokens if len(m.common) else np.zeros(len(tokens), bool)
            base = np.log10((m.common_counts[at[known]] + 0.1) / whole)
            row = part.column("row").to_numpy()
            sums = [np.bincount(owner, minlength=size), np.bincount(owner[known], minlength=size), np.bincount(owner[known], base, size), np.bincount(owner, _log_shares(m, blocks, tokens), size)]
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("key"), pa.array(mix(row.view(np.uint64)).view(np.int64)), pa.array(np.zeros(size, np.int64)), *map(pa.array, sums)], names)
            rare, times = tokens[~known], owner[~known]
            order = np.lexsort((rare, times))
            rare, times = rare[order], times[order]
            first = np.flatnonzero(np.r_[True, (rare[1:] != rare[:-1]) | (times[1:] != times[:-1])]) if len(rare) else np.zeros(0, np.int64)
            n = np.diff(np.r_[first, len(rare)])
            none = pa.nulls(len(first), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(row[times[first]]), pa.nulls(len(first), part.column("key").type), pa.array(rare[first].view(np.int64)), pa.array(n), none, none, none.cast(pa.float64()), none.cast(pa.float64())], names)

    schema = f"row long, key {kind}, item long, times long, n_tokens long, n_known long, base double, score double"
    scored = rows.mapInArrow(score, schema)
    counts = exact.select(F.col("item").alias("word"), "n")
    joined = scored.join(counts, (F.col("item") == F.col("word")) & (F.col("times") > 0), "left")
    rare = F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(whole))
    return joined.groupBy("row").agg(
        F.max("key").alias(key),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", F.when(F.col("n").isNotNull(), F.col("times")), F.lit(0))).cast("long").alias("n_known"),
        F.sum(F.coalesce("base", rare)).alias("base_score"),
        F.sum("score").alias("score"),
    ).drop("row")
