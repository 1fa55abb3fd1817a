"""From raw documents to packed training sequences, stage by stage.

``STAGES`` names the stages in order.  Each takes a Spark session, the
documents that the stage before kept, and the folder of tables, and returns a
DataFrame; all but the last return documents with the columns they came with.
``run`` writes each stage's result to the shared scratch folder and reads it
again for the next one, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqsieve.llm import language_id, line_dedup, packing, simhash, toxicity
from dqsieve.llm.queries import TOXIC_FROM, table
from dqsieve.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labelled ones, scores below the threshold; null texts count as empty."""
    labels = table(spark, sf_dir, "labels")
    model = toxicity.fit_sample(docs.select("doc_id", "text"), labels)
    return docs.where(toxicity.scorer(spark, model)("text") < TOXIC_FROM)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; ``lang`` becomes the language found.  Null texts go."""
    models = language_id.fit_sample(docs.select("doc_id", "text", "lang"))
    found = docs.select(F.struct(*docs.columns).alias("row"), language_id.identifier(spark, models)("text").alias("found"))
    return found.where("found.accepted").select(*[
        F.col("found.language").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; ``n_chars`` counts what is left."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked within four bits; those with a null id all stay."""
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_bits=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, laid into sequences of at most 2048."""
    return packing.pack(docs, length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
