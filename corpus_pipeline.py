"""Five-stage pipeline from raw documents to packed training sequences. Part of ``riskspark.llm``.

Each stage consumes the full output of the previous one. All but the last preserve their input columns.
Every stage accepts an empty table, nulls in any column, duplicate rows and extra columns; see the underlying
operators for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.language import filter_by_language_score, train_language_tagger
from riskspark.llm.packing import pack_documents
from riskspark.llm.queries import build_tempered_mixture
from riskspark.llm.repeats import deduplicate_substrings
from riskspark.llm.simhash import drop_near_duplicates
from riskspark.llm.tokens import Tokenizer
from riskspark.operators.concurrency import ensure_min_partitions
from riskspark.sources.files import exists
from riskspark.sources.scratch import new_scratch_path
from riskspark.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no majority language, and set ``lang`` to the detected language."""
    return filter_by_language_score(
        ensure_min_partitions(docs), train_language_tagger(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 3), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document, drop emptied documents and recompute ``n_chars``."""
    return deduplicate_substrings(docs, min_bytes=50).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select and order documents by fair scheduling of sources under the production mixture weights."""
    mixture = build_tempered_mixture(
        docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    )
    return mixture.orderBy("slot", "offset").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every document and pack all tokens into sequences of the allowed lengths, preserving mixture order."""
    return pack_documents(docs, Tokenizer(), keep_order=True)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage is checkpointed as Parquet under ``work_dir`` (default: a new scratch directory) and read back
    by the next. Pass the ``work_dir`` of an interrupted run to resume it, skipping completed stages.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt = 0
        while exists(spark, path := f"{work_dir}/{name}/{attempt}") and not exists(
            spark, f"{path}/_SUCCESS"
        ):
            attempt += 1
        if not exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
