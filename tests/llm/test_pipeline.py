"""Edge-case tests for each corpus pipeline stage. Both the high- and low-quality texts are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, corpus
from tests.llm.test_classifiers import examples, corrupt_words, prose
from tests.support import values

GOOD, OTHER = (" ".join(prose(random.Random(seed), 200)) for seed in (11, 12))
UPPERCASE_TEXT = " ".join(f"{word.upper()}!!" for word in GOOD.split())
EDGE_CASE_DOCS = list(enumerate(EDGE_CASE_TEXTS, 100))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder, (rows, corruption_flags) = tmp_path_factory.mktemp("corpus"), examples(
        corrupt_words
    )
    corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [
        (doc_id, 1 - is_corrupted)
        for doc_id, is_corrupted in enumerate(corruption_flags)
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture
def kept_ids(spark, folder):
    """Provide a helper that runs a stage, asserts every output row is an input row, and returns the output IDs."""

    def run_stage(stage, rows: list[tuple]) -> list[int | None]:
        docs = corpus(spark, rows)
        output_df = stage(spark, docs, folder)
        output_rows = values(output_df)
        assert output_df.columns == [
            "doc_id",
            "text",
            "source",
            *CONFLICTING_COLUMNS,
        ] and set(output_rows) <= set(values(docs))
        return [row[0] for row in output_rows]

    return run_stage


def test_quality_filter_uses_text_instead_of_stored_label(kept_ids):
    rows = [
        (0, GOOD),
        (0, GOOD),
        (1, UPPERCASE_TEXT),
        (None, OTHER, None),
        (None, UPPERCASE_TEXT),
        *EDGE_CASE_DOCS,
    ]
    output_ids = kept_ids(corpus_pipeline.filter_quality, rows)
    assert [doc_id for doc_id in output_ids if doc_id not in dict(EDGE_CASE_DOCS)] == [
        None,
        0,
        0,
    ]
    assert len({doc_id in output_ids for doc_id, _ in EDGE_CASE_DOCS[:3]}) == 1


def test_deduplicates_identical_and_blank_texts(kept_ids):
    rows = [
        (2, GOOD),
        (1, GOOD),
        (1, GOOD),
        (None, GOOD),
        (None, OTHER, None),
        *EDGE_CASE_DOCS,
    ]
    assert kept_ids(corpus_pipeline.remove_exact_copies, rows) == [
        None,
        1,
        *dict(EDGE_CASE_DOCS[2:]),
    ]


def test_removes_near_duplicates_but_keeps_blank_texts_and_null_ids(kept_ids):
    rows = [
        (1, GOOD),
        (1, GOOD),
        (2, f"{GOOD} more"),
        (None, GOOD),
        (3, OTHER, None),
        *EDGE_CASE_DOCS,
    ]
    assert kept_ids(corpus_pipeline.remove_near_duplicates, rows) == [
        None,
        1,
        1,
        3,
        *dict(EDGE_CASE_DOCS),
    ]


def test_mix_upsamples_small_sources_and_drops_sources_without_words(kept_ids):
    rows = [
        (1, GOOD, "books"),
        (1, GOOD, "books"),
        (None, OTHER, None),
        (2, None, "blank"),
        *EDGE_CASE_DOCS,
    ]
    id_counts = Counter(kept_ids(corpus_pipeline.mix_sources, rows))
    assert (id_counts[1], id_counts[None], id_counts[2]) == (4, 2, 0)
    assert {id_counts[doc_id] for doc_id, _ in EDGE_CASE_DOCS} <= {1, 2}


def test_token_encoding_round_trips_for_every_row(spark, folder):
    rows = [(None, OTHER, None), (1, GOOD), (1, GOOD), *EDGE_CASE_DOCS]
    encoded_df = corpus_pipeline.encode_tokens(spark, corpus(spark, rows), folder)
    actual = values(encoded_df.selectExpr("doc_id", "n_tokens > 0", "round_trips"))
    assert actual == [(row[0], bool(row[1]), True) for row in rows]


def test_pipeline_handles_empty_input_tables(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
