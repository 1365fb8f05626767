"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import (
    embedding_dedup,
    language,
    mixing,
    packing,
    repeats,
    simhash,
    top_k,
    warc,
)
from riskspark.llm.quality import QualityModel, text_statistics
from riskspark.llm.tokens import Tokenizer
from riskspark.llm.vectors import quantise
from riskspark.operators.concurrency import ensure_min_partitions
from riskspark.sources.scratch import materialise, new_scratch_path
from riskspark.sources.tables import read_table

QUANTISATION_SCALE = 64
QUERY_SPACING = 20
NEIGHBOURS = 20

# The mixture samples this fraction of the corpus without repetition, weighting sources by the square root of size.
MIXTURE_SHARE = 0.8
MIXTURE_EXPONENT = 0.5


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in passages of 50+ bytes that occur in an earlier document, and hash the rest."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise("embedding", QUANTISATION_SCALE).alias("embedding")
    )
    return top_k.top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document in the training mixture with its block's release, deadline and slot."""
    mixture = build_tempered_mixture(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    return mixture.select("doc_id", "source", *mixing.SCHEDULE_COLUMNS)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and code-switched spans, holding out a quarter of documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    tagger = language.train_language_tagger(docs.filter(~F.col("held_out")))
    return language.identify_languages(
        ensure_min_partitions(docs.select("doc_id", "held_out", "text")), tagger
    ).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), Tokenizer())


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the labels from training."""
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    features = docs.select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        text_statistics("text").alias("statistics"),
    )
    features = materialise(features)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = QualityModel.fit(features.filter(~F.col("held_out")).join(labels, "doc_id"))
    return model.classify(features, "statistics").drop("statistics")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's group and its links to same-label embeddings with cosine similarity of at least 0.98."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to shared scratch storage, read them back by index and return the record metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_records(index, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def build_tempered_mixture(docs: DataFrame) -> DataFrame:
    """Mix documents using the production weights, which downsample the largest sources first."""
    sizes = mixing.source_sizes(docs)
    budget = math.ceil(MIXTURE_SHARE * sum(sizes.values()))
    return mixing.mix_sources(
        docs, mixing.tempered_weights(sizes, budget, MIXTURE_EXPONENT), budget
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold`` out of ``of`` folds. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
