"""Jobs over stored tables: each takes the session and the folder that holds ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.contamination import find_items
from starforge.llm.language import fit_languages, identify_language
from starforge.llm.language_model import fit_words, score_texts
from starforge.llm.near_duplicates import near_duplicate_classes
from starforge.llm.personal_data import find_personal_data
from starforge.llm.quality import fit_quality, score_quality
from starforge.llm.sampling import fold
from starforge.llm.secrets import BASE_RULES, scan_versions
from starforge.llm.semi_markov import KINDS

from starforge.llm.pieces import Vocabulary
from starforge.llm.tokenization import decode_documents, default_vocabulary, encode_documents
from starforge.llm.vector_search import nearest_vectors, ranked


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _span_report(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Counts by kind and a digest of the ``base`` spans, and all ``spans`` as ``kind:start:end``."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, learning from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the language of every document, learning from two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    fold_of = fold(F.col("doc_id"), 3)
    found = identify_language(docs, fit_languages(docs.where(fold_of != 1)))
    return found.select("doc_id", (fold_of == 1).alias("held_out"), F.col("nearest").alias("lang_pred"), "score", "rejected")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document: counts and a digest of the base kinds, and all spans."""
    found = scan_versions(_table(spark, tables_dir, "documents").select("doc_id", "text"), "text")
    kinds = [rule[0] for rule in BASE_RULES]
    return _span_report(found.withColumn("base", F.filter("spans", lambda s: s["kind"].isin(kinds))), kinds)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every document the id of its class of near duplicates."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the benchmark items that each document holds, whole or slightly edited."""
    return find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document: counts and a digest of the usual notations, and all spans."""
    return _span_report(find_personal_data(_table(spark, tables_dir, "documents")), KINDS)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, and decode it again: its ids, and the length and digest of the text they give."""
    vocabulary = Vocabulary.load(default_vocabulary())
    encoded = encode_documents(_table(spark, tables_dir, "documents"), vocabulary).withColumn("row", F.struct("doc_id", "ids"))
    decoded = decode_documents(encoded, vocabulary, key="row")
    return decoded.select("row.doc_id", F.size("row.ids").alias("n_pieces"), "row.ids", F.char_length("text").alias("decoded_chars"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document under a word model of nine tenths of them."""
    docs = _table(spark, tables_dir, "documents")
    fold_of = fold(F.col("doc_id"), 10)
    model, counts = fit_words(docs.where(fold_of != 0))
    scored = score_texts(docs, model, counts)
    return scored.select("doc_id", (fold_of == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, out of all."""
    vectors = _table(spark, tables_dir, "embeddings")
    found = nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)
    return ranked(found.withColumnRenamed("query", "query_id"), "query_id").withColumnRenamed("id", "vec_id")
