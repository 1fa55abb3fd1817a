"""Each operator applied with production parameters to the tables of a folder.

Every function takes a Spark session and the folder holding ``NAME.parquet``
tables, and returns one row per document unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqsieve.llm import bin_packing, katz, language_id, line_dedup, packing, piece_scan, quality, simhash, toxicity

# A document counts as toxic from this score on.
TOXIC_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that an earlier document holds: line counts and the SHA-256 of what is kept."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, min_chars=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document over four-word shingles, and its group of documents linked within four bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _held_out(modulus: int, remainder: int):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    models = language_id.fit_sample(docs.where(~_held_out(5, 0)).select("doc_id", "text", "lang"))
    return language_id.identify(docs, models).select(
        "doc_id", _held_out(5, 0).alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of two thirds of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~_held_out(3, 1))
    scores = toxicity.score(docs, toxicity.fit_sample(docs, labels))
    return scores.select("doc_id", _held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens, with a checksum of its ids."""
    return packing.pack(table(spark, folder, "documents"), length=2048).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def whole_documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in few training sequences of at most 2048 tokens; only longer documents are cut."""
    return bin_packing.pack_whole(table(spark, folder, "documents"), length=2048).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document, whether it fails the fixed limits, and whether the proven rules keep it."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = quality.judge(table(spark, folder, "documents"), table(spark, folder, "labels"), stratum="lang", accept=~failed)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by")


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a word bigram model, counted over six sevenths of the documents, finds each document."""
    docs = table(spark, folder, "documents")
    return katz.score(docs, ~_held_out(7, 2), order=2).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document in vocabulary pieces: how many, a checksum of their ids, and whether decoding gives the text back."""
    rows = table(spark, folder, "documents").withColumn("ids", piece_scan.encoder()("text"))
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
                       F.col("text").eqNullSafe(piece_scan.decoder()("ids")).alias("restored"))
