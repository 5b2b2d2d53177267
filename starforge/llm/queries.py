"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and so on, and reads its whole tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (archive, bytepairs, centroids, decontamination, embeddings, language,
                           lines, passages, personal_data, simhash, token_counts, toxicity)
from starforge.llm.texts import id_share
from starforge.session import shared_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per document and item."""
    return decontamination.benchmark_overlaps(_table(spark, folder, "documents"),
                                              _table(spark, folder, "benchmark"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    coded = bytepairs.encode_and_decode(_table(spark, folder, "documents"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page without the lines that its host repeats on many pages.

    The texts and the hashes of their lines are stored once on shared storage. Counting lines reads
    the hashes only.
    """
    path = f"{shared_dir(spark)}/page-texts-{uuid.uuid4().hex}"
    _table(spark, folder, "pages").select(
        "page_id", "url", lines.visible_lines(F.col("html")).alias("text")).withColumn(
        "line_hashes", lines.line_keys(F.col("text"))).write.parquet(path)
    pages = spark.read.parquet(path)
    return lines.without_boilerplate(pages, lines.host(F.col("url")), hashes_column="line_hashes")


def language_fold(docs: DataFrame) -> DataFrame:
    """Documents that languages may be learned from; the other third is held out."""
    return docs.where(id_share("doc_id", 3) != 1)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out third."""
    docs = _table(spark, folder, "documents")
    model = language.learn_languages(language_fold(docs), "doc_id", "text", "lang")
    return language.predict_language(docs, model).select(
        "doc_id", (id_share("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to an archive on shared storage and read them back."""
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    archive.write_archive(_table(spark, folder, "documents"), path)
    return archive.read_archive(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(id_share("doc_id", 4) != 2)
    chances = toxicity.character_model(docs)
    model = toxicity.learn_toxicity(docs, labels, chances)
    return toxicity.score_toxicity(docs, model, chances).select(
        "doc_id", (id_share("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: pattern matches per kind, their digest, and all spans.

    A span is written ``kind:start:end``.
    """
    docs = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_field(docs))
    by_pattern = F.filter("spans", lambda s: s["pattern"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind))

    return found.select(
        "doc_id",
        *[count(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(written(by_pattern), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors with equal labels: links, group, and whether each is kept."""
    return embeddings.cosine_groups(_table(spark, folder, "embeddings"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones hold."""
    cut = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every vector, with a digest of its centroid."""
    placed = centroids.cluster(_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return placed.withColumn("centroid_sha256", digest).drop("centroid")
