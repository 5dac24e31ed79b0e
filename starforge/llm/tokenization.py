"""SentencePiece encoding and decoding of whole tables, with giant texts shared out among tasks.

A text over ``GIANT`` characters is cut into chunks. Each chunk, wherever it is
processed, gives a small table of the best score from every piece that may lie
across its start to every one across its end. Tables of neighbouring chunks are
multiplied pairwise up to the whole text, which settles every border, and then
each chunk is traced back on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.pieces import SPACE, Vocabulary, combine
from starforge.llm.texts import slices

GIANT = 60_000
#: Chunks cut from the whole text in one go. Each cut counts characters from the start of what it is made from.
_GROUP = 64


def default_vocabulary() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _lists(found: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), np.int32)))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text", giant: int = GIANT) -> DataFrame:
    """``key, ids`` for each row; a null or empty text has no ids. Columns not named are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            marked = ((SPACE + t.replace(" ", SPACE)) if t else "" for t in part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("key"), _lists([shared.value.encode_marked(t) for t in marked])], ["key", "ids"])

    usual = rows.where(F.char_length("text") <= giant).mapInArrow(encode, f"key {kind}, ids array<int>")

    # Giants: equal texts are encoded once, whatever their keys.
    large = rows.where(F.char_length("text") > giant).withColumn("blob", F.md5(F.col("text").cast("binary")))
    around, size = vocabulary.longest, giant // 2
    whole = F.concat(F.lit(SPACE), F.replace(F.col("text"), F.lit(" "), F.lit(SPACE)))
    begin = lambda part: F.greatest(part * size - around, F.lit(0))

    def cut(w: Column) -> Column:
        """All chunks of a text, each with its surroundings."""

        def group(first: Column) -> Column:
            part = F.substring(w["text"], begin(first) + 1, F.lit(_GROUP * size + 3 * around))
            numbers = F.sequence(first, F.least(first + _GROUP - 1, w["parts"]))
            one = lambda p: lambda i: F.struct(i.alias("part"), F.substring(p, begin(i) - begin(first) + 1, F.lit(size + 2 * around)).alias("text"), (i == w["parts"]).alias("last"))
            return F.get(F.transform(F.array(part), lambda p: F.transform(numbers, one(p))), F.lit(0))

        return F.flatten(F.transform(F.sequence(F.lit(0), w["parts"], F.lit(_GROUP)), group))

    # One-element arrays name a text, so that it is made once.
    marked = F.array(F.struct(whole.alias("text"), F.floor(F.char_length("text") / size).cast("int").alias("parts")))
    chunks = large.select("blob", F.inline(F.get(F.transform(marked, cut), F.lit(0))))
    # This also deals the chunks of a text out to different tasks.
    chunks = chunks.dropDuplicates(["blob", "part"])

    def ends(chunk: dict) -> tuple[str, int, int]:
        a = min(chunk["part"] * size, around)
        return chunk["text"], a, len(chunk["text"]) if chunk["last"] else a + size

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                steps = [(*entry, *leave, score) for entry, row in shared.value.transfer(*ends(chunk)).items() for leave, score in row.items()]
                yield pa.RecordBatch.from_pydict({"blob": [chunk["blob"]], "part": pa.array([chunk["part"]], pa.int32()), "steps": pa.array([steps and list(np.ravel(steps))], pa.list_(pa.float64()))})

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        tables = []
        for row in sorted(table.to_pylist(), key=lambda r: r["part"]):
            tables.append({})
            for a, b, c, d, score in np.reshape(row["steps"], (-1, 5)).tolist():
                tables[-1].setdefault((int(a), int(b)), {})[int(c), int(d)] = score
        cuts = [[*entry, *leave] for entry, leave in combine(tables)]
        return pa.table({"blob": [key[0].as_py()] * len(cuts), "part": pa.array(range(len(cuts)), pa.int32()), "cuts": pa.array(cuts, pa.list_(pa.int32()))})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                a, b, c, d = chunk["cuts"]
                yield pa.RecordBatch.from_arrays([pa.array([chunk["blob"]]), pa.array([chunk["part"]], pa.int32()), _lists([shared.value.trace(*ends(chunk), (a, b), (c, d))])], ["blob", "part", "ids"])

    tables = chunks.mapInArrow(transfers, "blob string, part int, steps array<double>")
    settled = tables.groupBy("blob").applyInArrow(settle, "blob string, part int, cuts array<int>")
    traced = chunks.join(settled, ["blob", "part"]).mapInArrow(trace, "blob string, part int, ids array<int>")
    joined = traced.groupBy("blob").agg(F.flatten(F.sort_array(F.collect_list(F.struct("part", "ids")))["ids"]).alias("ids"))
    return usual.unionByName(large.select("key", "blob").join(joined, "blob").select("key", "ids")).withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key, text`` for each row; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else "" for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], ["key", "text"])

    return rows.mapInArrow(decode, f"key {rows.schema['key'].dataType.simpleString()}, text string").withColumnRenamed("key", key)
