"""Cleans and encodes a corpus: each stage works on what the one before has kept.

``STAGES`` names the stages in order. A stage is a function of the session, the documents and
the folder of source tables, and returns a DataFrame that is stored and read again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import bytepairs, decontamination, language, lines, queries, simhash
from starforge.session import shared_dir

#: A line is boilerplate if it stands in more than this share of its source's different texts.
#: A source is wider than a web host, so its boilerplate has smaller shares. In sample corpora
#: lines that all sources repeat stood in at least 8.6 % of the texts, all others in at most 4.7 %.
SOURCE_SHARE = 0.065


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, with the predicted one as ``lang``; texts without letters go.

    If no document is labelled with its language, there is nothing to learn from and all stay.
    """
    model = language.learn_languages(queries.language_fold(docs), "doc_id", "text", "lang")
    if model is None:
        return docs
    # Whole rows stand in for ids, so that none is lost or mixed up by its id.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = language.predict_language(rows, model, "doc").where(F.col("lang_pred") != language.UNKNOWN)
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col("doc").getField(c).alias(c)
                          for c in docs.columns])


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats; those without any text go.

    Copies count once and keep their text, so that one of them can stay in the next stage.
    """
    cut = lines.without_boilerplate(docs.where(F.col("text").rlike(r"\S")), F.col("source"),
                                    max_share=SOURCE_SHARE, spare_copies=True)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    coded = bytepairs.encode_and_decode(docs)
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", cut_boilerplate),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages, each stored on shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
