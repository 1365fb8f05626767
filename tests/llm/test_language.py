from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.llm import queries
from riskspark.llm.crf import forward_backward
from riskspark.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_tagger,
)
from riskspark.sources.tables import read_table, create_small_df
from tests.llm.support import (
    SYLLABLES,
    generate_text,
    create_documents_df,
    add_extra_columns,
)
from tests.support import collect_by_key


def create_labelled_df(spark):
    rows = [
        (generate_text(seed, 60, language), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [*rows[:5], (None, "aa"), ("123", "zz"), ("kari", None)]
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def tagger(spark):
    return train_language_tagger(create_labelled_df(spark), sample_docs=45)


@pytest.mark.parametrize("piece_length", [1, 2, 3, 100])
def test_forward_backward_matches_brute_force_enumeration(piece_length):
    rng = np.random.default_rng(0)
    bounds = np.array([0, 0, 7, 8, 8, 12, 12])
    scores = rng.normal(0, 2, (12, 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(np.unique(bounds)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = np.exp(
            scores[np.arange(start, end), paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, bounds, transitions, piece_length),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_training_is_order_independent_and_favours_self_transitions(spark, tagger):
    assert tagger.languages == ["aa", "bb", "cc"]
    assert (tagger.transitions.argmax(axis=1) == np.arange(3)).all()
    retrained = train_language_tagger(
        create_labelled_df(spark).repartition(5), sample_docs=45
    )
    np.testing.assert_array_equal(retrained.weights, tagger.weights)


def test_splits_code_switched_text_at_language_boundaries(spark, tagger):
    parts = [
        generate_text(101, 30, "bb"),
        generate_text(102, 10, "aa"),
        generate_text(103, 20, "bb"),
    ]
    row = identify_languages(
        create_documents_df(spark, [(1, ". ".join(parts).upper())]), tagger
    ).first()
    assert [row.text[start:end].lower() for _, start, end in row.stretches] == parts
    assert [span.lang for span in row.stretches] == ["bb", "aa", "bb"]
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(5 / 6, abs=0.02))


def test_scores_long_text_without_truncation(spark, tagger):
    text = f"{generate_text(1, 100_000, 'aa')} {'ka' * 50_000} {generate_text(2, 200_000, 'cc')}"
    row = (
        identify_languages(create_documents_df(spark, [(1, text)]), tagger)
        .drop("text")
        .first()
    )
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(2 / 3, abs=0.01))


def test_texts_without_letters_are_undetermined_and_rejected(spark, tagger):
    trilingual_text = " ".join(generate_text(7, 30, language) for language in SYLLABLES)
    rows = [
        *enumerate([None, "", " 12 ?!", "́", "karí to", trilingual_text]),
        (None, "жидо"),
    ]
    docs = add_extra_columns(
        create_documents_df(spark, rows), "score", "row", "result", "lang"
    )
    predictions = collect_by_key(identify_languages(docs, tagger), "doc_id")
    assert {
        (predictions[doc_id].lang_pred, predictions[doc_id].score)
        for doc_id in range(4)
    } == {("und", 0.0)}
    accepted_rows = filter_by_language_score(docs, tagger).drop("text").collect()
    assert set(accepted_rows) == {
        (4, "score", "row", "result", "aa"),
        (None, "score", "row", "result", "cc"),
    }


def test_handles_training_data_with_zero_or_one_language(spark):
    docs = create_documents_df(spark, [(1, "kari"), (1, "kari")])
    empty_tagger, monolingual_tagger = (
        train_language_tagger(create_labelled_df(spark).where(F.col("lang") == lang))
        for lang in ("zz", "bb")
    )
    assert (
        identify_languages(docs, empty_tagger).select("lang_pred", "score").collect()
        == [("und", 0.0)] * 2
    )
    assert (
        identify_languages(docs, monolingual_tagger)
        .select("lang_pred", "score")
        .collect()
        == [("bb", 1.0)] * 2
    )
    assert filter_by_language_score(docs, empty_tagger).count() == 2
    assert identify_languages(docs.limit(0), monolingual_tagger).isEmpty()


def test_held_out_accuracy(spark, data_dir):
    predictions = queries.predict_document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    pdf = predictions.select("held_out", "lang", "lang_pred", "score").toPandas()
    assert pdf.score.between(0, 1).all() and 0.2 < pdf.held_out.mean() < 0.3
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() > 0.97
