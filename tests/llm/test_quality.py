import numpy as np
import pytest

from riskspark.llm import queries
from riskspark.llm.quality import STATISTICS, QualityModel, text_statistics
from riskspark.sources.tables import read_table, create_small_df
from tests.llm.support import generate_text, create_documents_df, add_extra_columns
from tests.support import pairwise_auc

STATISTICS_SCHEMA = "statistics array<double>, quality int"


def collect_scores(model, df):
    return np.array(df.select(model.score("statistics")).collect()).ravel()


def test_scores_match_regularised_qda_formula(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(300) < 0.7).astype(int)
    features = (
        rng.normal(size=(300, len(STATISTICS))) * (2 - labels[:, None])
        + 0.3 * labels[:, None]
    )
    valid_df = create_small_df(
        spark, zip(features.tolist(), labels.tolist()), STATISTICS_SCHEMA
    )
    invalid_df = create_small_df(
        spark,
        [(None, 1), (features[0].tolist(), None), (features[0].tolist(), 7)],
        STATISTICS_SCHEMA,
    )
    model = QualityModel.fit(
        add_extra_columns(valid_df.union(invalid_df), "cell", "value"),
        pooling=0.3,
        shrinkage=0.2,
    )

    priors = (np.bincount(labels) + 1) / 302
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label in (0, 1):
        covariance = 0.8 * (
            0.7 * class_covs[label] + 0.3 * np.average(class_covs, 0, priors)
        ) + 0.2 * np.diag(features.var(axis=0))
        centred = features - features[labels == label].mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            priors[label] * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    np.testing.assert_allclose(
        collect_scores(model, valid_df), densities[1] / sum(densities), atol=1e-9
    )


def test_statistics_detect_corrupted_text_and_are_independent_of_other_rows(spark):
    text = generate_text(1, 300)
    # Deliberately corrupted variants of synthetic text.
    corrupted_texts = {
        "upper": text.upper(),
        "symbol": text.replace(" ", "### "),
        "doubled_word": "kari " * 300,
    }
    texts = [
        text,
        *corrupted_texts.values(),
        None,
        "",
        generate_text(2, 200_000) + "#" * 500_000,
        text,
    ]
    stats_rows = (
        create_documents_df(spark, enumerate(texts))
        .coalesce(1)
        .select(text_statistics("text"))
        .collect()
    )
    clean, *corrupted, null, empty, long, duplicate = (
        dict(zip(STATISTICS, row[0], strict=True)) for row in stats_rows
    )
    assert all(
        stats[name] > clean[name] + 2 for name, stats in zip(corrupted_texts, corrupted)
    )
    assert long["symbol"] > clean["symbol"] + 2
    assert clean == duplicate and null == empty and np.isfinite(stats_rows).all()


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([1, 1, 1], 0.8), ([0], 1 / 3), ([0, 1, 1], 0.6)],
)
def test_score_equals_smoothed_prior_for_indistinguishable_classes(
    spark, labels, expected
):
    features = [1.5] * len(STATISTICS)
    model = QualityModel.fit(
        create_small_df(
            spark, [(features, label) for label in labels], STATISTICS_SCHEMA
        )
    )
    df = create_small_df(
        spark, [(features, None), ([2.0] * len(features), None)], STATISTICS_SCHEMA
    )
    np.testing.assert_allclose(collect_scores(model, df), expected, atol=1e-6)
    assert collect_scores(model, df.limit(0)).size == 0


def test_classifies_null_empty_and_duplicate_documents(spark):
    # Synthetic text, with every other document deliberately corrupted.
    rows = [
        (generate_text(seed, 100).replace(" ", " " if seed % 2 else "### "), seed % 2)
        for seed in range(60)
    ]
    labelled_df = create_small_df(
        spark, [*rows, (None, None)], "text string, quality int"
    )
    model = QualityModel.fit(
        labelled_df.withColumn("statistics", text_statistics("text"))
    )
    docs = create_documents_df(
        spark,
        [
            (1, rows[0][0]),
            (2, generate_text(99, 100)),
            (2, generate_text(99, 100)),
            (None, None),
            (3, ""),
        ],
    )
    docs = add_extra_columns(docs, "score", "predicted", "statistics")
    corrupted, clean, duplicate, null, empty = model.classify(docs).collect()
    assert (corrupted.predicted, clean.predicted, clean.statistics) == (
        0,
        1,
        "statistics",
    )
    assert clean.score == pytest.approx(
        duplicate.score
    ) and 0 <= null.score == pytest.approx(empty.score)
    assert model.classify(docs.limit(0)).isEmpty()


def test_held_out_accuracy(spark, data_dir):
    scored_df = queries.score_document_quality(spark, data_dir)
    pdf = (
        scored_df.where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert scored_df.count() == read_table(spark, data_dir, "documents").count()
    assert (pdf.predicted == pdf.quality).mean() > 0.96
    assert pairwise_auc(pdf.score, pdf.quality) > 0.96
