import pytest

import corpus_pipeline
from riskspark.llm.mixing import BLOCK_SIZE, source_sizes
from riskspark.llm.queries import build_tempered_mixture
from riskspark.sources.tables import create_small_df
from tests.llm.support import SYLLABLES, generate_text, add_extra_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_text(-1, 60)
CLEAN_DOC_IDS = range(120)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    languages = list(SYLLABLES)
    rows = [
        (
            n,
            generate_text(1000 + n, 900, languages[n % 3]),
            languages[n % 3],
            "hot" if n % 4 else "rare",
        )
        for n in CLEAN_DOC_IDS
    ]
    rows += [
        (200, "1234 !!", "aa", "hot"),
        (201, None, None, None),
        (202, rows[0][1], "aa", "hot"),
        rows[1],
    ]
    rows += [
        (203, rows[3][1].upper(), None, "hot"),
        (None, generate_text(7, 200), "aa", None),
    ]
    rows += [
        (
            n,
            f"{generate_text(n, 300)}. {PASSAGE}. {generate_text(-n - 9000, 300)}",
            None,
            "rare",
        )
        for n in (204, 205)
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = add_extra_columns(
        create_small_df(spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA),
        "row",
        "score",
        "slot",
        "kept",
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(corpus_dir), str(corpus_dir / "work"))
    return (
        corpus_dir,
        docs,
        [
            spark.read.parquet(str(corpus_dir / "work" / name / "0"))
            for name, _ in corpus_pipeline.STAGES
        ],
    )


def test_applies_every_stage_and_preserves_clean_documents(finished):
    _, docs, stage_outputs = finished
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    identified, deduplicated, trimmed, mixed = (
        {row.doc_id: row for row in df.collect()} for df in stage_outputs[:-1]
    )
    assert (
        set(identified) == {*CLEAN_DOC_IDS, None, 202, 203, 204, 205}
        and identified[204].lang == "aa"
    )
    assert set(deduplicated) == {*CLEAN_DOC_IDS, None, 204, 205} and stage_outputs[
        1
    ].count() == len(deduplicated)
    assert [
        doc_id
        for doc_id, row in deduplicated.items()
        if row.text != trimmed[doc_id].text
    ] == [205]
    assert PASSAGE[20:70] not in trimmed[205].text and trimmed[205].n_chars == len(
        trimmed[205].text
    )
    sizes_before = source_sizes(stage_outputs[2])
    sizes_after = source_sizes(stage_outputs[3])
    assert [
        source
        for source in sizes_before
        if sizes_before[source] - sizes_after.get(source, 0) > BLOCK_SIZE
    ] == ["hot"]
    assert {
        piece.doc_id
        for sequence in stage_outputs[-1].collect()
        for piece in sequence.pieces
    } == set(mixed)


def test_sequence_order_matches_mixing_schedule(finished):
    *_, trimmed_df, _, sequences = finished[2]
    schedule = {
        row.doc_id: (row.slot, row.offset)
        for row in build_tempered_mixture(trimmed_df).collect()
    }
    start_positions = [
        schedule[row.pieces[0].doc_id]
        for row in sequences.orderBy("sequence_id").collect()
    ]
    assert (
        start_positions == sorted(start_positions)
        and start_positions[0][0] < start_positions[-1][0]
    )


def test_resume_reruns_only_incomplete_stage(spark, finished, monkeypatch):
    corpus_dir, _, stage_outputs = finished
    (corpus_dir / "work" / "extra" / "0").mkdir(parents=True)
    stages = [(name, None) for name, _ in corpus_pipeline.STAGES] + [
        ("extra", lambda _, docs, __: docs)
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert (
        corpus_pipeline.run(spark, str(corpus_dir), str(corpus_dir / "work")).count()
        == stage_outputs[-1].count()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_small_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
