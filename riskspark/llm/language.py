"""Word-level language identification that splits mixed-language text into single-language segments.

Training requires only document-level language labels. The model is defined in ``word_tagger``.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    chunk_by_bytes,
    run_bounds,
    to_struct_array,
)
from riskspark.llm.blocks import broadcast_with_code
from riskspark.llm.characters import Characters
from riskspark.llm.word_tagger import WordTagger
from riskspark.operators.validation import require_columns

UNDETERMINED = "und"
MIN_SCORE = 0.5
SAMPLE_DOCS = 2000
MAX_LANGUAGES = 256
CHUNK_BYTES = 2**19

# Upper limits on spans per sampled document, and on words and characters per span. Spans can start anywhere.
SPANS_PER_DOC = 8
SPAN_WORDS = 40
SPAN_CHARACTERS = 1000

RESULT_TYPE = "struct<lang_pred: string, score: double, stretches: array<struct<lang: string, start: int, end: int>>>"


def train_language_tagger(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS, seed: int = 42
) -> WordTagger:
    """Train on the ``text`` and ``lang`` of at most ``sample_docs`` documents, with an equal quota per language.

    Sampling is by text hash, so it is independent of row order and partitioning, and duplicates count once.
    Documents with a null language or no letters are ignored; if none remain, the tagger is untrained.
    """
    spans = _collect_training_spans(docs, sample_docs, seed)
    return WordTagger.train(
        spans["text"].combine_chunks(), spans["lang"].to_pylist(), seed
    )


def identify_languages(docs: DataFrame, tagger: WordTagger) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``stretches`` columns, computed from the full ``text``.

    The prediction is the language with the highest expected fraction of words, and the score is that fraction.
    Ties are broken by language name. ``stretches`` holds segments of consecutive words with the same most likely
    language, as half-open character ranges. Null text or text without letters gets ``und``, score 0 and no
    segments, as does all text if the tagger is untrained. All rows, including duplicates, and all other
    columns are preserved, and no shuffle is needed. Empty input returns no rows.
    """
    require_columns(docs, ["text"])
    # Small enough to broadcast: about 1 MB of weights per language, for at most MAX_LANGUAGES languages.
    broadcast_tagger = broadcast_with_code(docs.sparkSession, tagger)

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_languages(chunk, broadcast_tagger.value)
                for chunk in chunk_by_bytes(texts, CHUNK_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so the optimiser does not duplicate the call in a downstream filter.
    prediction = F.arrow_udf(predict_batch, RESULT_TYPE).asNondeterministic()("text")
    rows = docs.drop("lang_pred", "score", "stretches").select(
        F.struct("*").alias("row"), prediction.alias("result")
    )
    return rows.select("row.*", "result.*")


def filter_by_language_score(
    docs: DataFrame, tagger: WordTagger, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``, and set ``lang`` to that language.

    Texts without letters are dropped. If the tagger is untrained, the input is returned unchanged.
    """
    if not tagger.languages:
        return docs
    predicted = identify_languages(
        docs.select("text", F.struct("*").alias("row")), tagger
    )
    accepted = predicted.filter(
        (F.col("score") >= min_score) & (F.size("stretches") > 0)
    )
    return accepted.select(
        F.col("row").withField("lang", F.col("lang_pred")).alias("row")
    ).select("row.*")


def _predict_languages(texts: pa.Array, tagger: WordTagger) -> pa.StructArray:
    characters = Characters(
        texts if tagger.languages else pa.nulls(len(texts), pa.string())
    )
    words = characters.words()
    marginals = tagger.marginals(words) if len(words.entries) else np.zeros((0, 1))

    languages = pa.array([*tagger.languages, UNDETERMINED])
    word_counts = np.diff(words.text_bounds)
    text_ids = np.repeat(np.arange(len(texts)), word_counts)
    scores = np.stack(
        [np.bincount(text_ids, probs, len(texts)) for probs in marginals.T]
    ) / np.maximum(word_counts, 1)
    labels = marginals.argmax(axis=1)
    segment_bounds = run_bounds(text_ids, labels)
    first_words = segment_bounds[:-1]
    last_words = segment_bounds[1:] - 1
    segments = to_struct_array(
        lang=languages.take(labels[first_words]),
        start=(
            words.starts[first_words] - characters.bounds[text_ids[first_words]]
        ).astype(np.int32),
        end=(words.ends[last_words] - characters.bounds[text_ids[last_words]]).astype(
            np.int32
        ),
    )
    return to_struct_array(
        lang_pred=languages.take(
            np.where(word_counts > 0, scores.argmax(axis=0), len(tagger.languages))
        ),
        score=scores.max(axis=0).round(9),
        stretches=to_list_array(
            np.searchsorted(first_words, words.text_bounds), segments
        ),
    )


def _collect_training_spans(docs: DataFrame, sample_docs: int, seed: int) -> pa.Table:
    """Collect labelled spans from a document sample stratified by language, in deterministic order."""
    require_columns(docs, ["text", "lang"])
    labelled = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed = labelled.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    lang_counts = (
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > min(MAX_LANGUAGES, sample_docs):
        raise ValueError(
            f"There are more than {min(MAX_LANGUAGES, sample_docs)} languages to learn"
        )

    # Pre-sample with a safety margin so that few rows need ranking, however skewed the languages are.
    quota = sample_docs // max(len(lang_counts), 1)
    sample_rate = F.when(F.lit(False), 0.0)
    for language, count in lang_counts:
        sample_rate = sample_rate.when(
            F.col("lang") == language, (1.5 * quota + 20) / count
        )
    sampled = hashed.filter(F.col("draw") / 2.0**64 + 0.5 < sample_rate).distinct()
    ranked = sampled.withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )
    spans = (
        ranked.filter(F.col("place") <= quota)
        .select("lang", "text")
        .mapInArrow(_sample_spans, "lang string, text string")
    )
    return spans.toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])


def _sample_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each full text into random-length spans and sample up to ``SPANS_PER_DOC`` of them."""
    for batch in batches:
        row_indices, spans = [], []
        for row_index in range(len(batch)):
            characters = Characters(batch["text"][row_index : row_index + 1])
            words = characters.words()
            rng = np.random.default_rng(zlib.crc32(characters.codes))
            num_words = len(words.entries)
            bounds = np.unique(
                np.minimum(
                    lengths_to_bounds(rng.integers(1, SPAN_WORDS + 1, num_words)),
                    num_words,
                )
            )
            for span_index in rng.permutation(len(bounds) - 1)[:SPANS_PER_DOC]:
                codes = characters.codes[
                    words.starts[bounds[span_index]] : words.ends[
                        bounds[span_index + 1] - 1
                    ]
                ]
                spans.append(
                    codes[:SPAN_CHARACTERS].astype("<u4").tobytes().decode("utf-32-le")
                )
                row_indices.append(row_index)
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(pa.array(row_indices, "int64")),
                "text": pa.array(spans, "string"),
            }
        )
