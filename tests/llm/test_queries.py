"""Tests for the built-in corpus queries and the pipeline on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starsift.llm import queries, queries_sql
from tests.llm.test_byte_bpe import reference_encoder
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_pii import find_reference_spans
from tests.support import assert_same_rows, values


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read(folder, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def over(documents, sql: str):
    with duckdb.connect() as connection:
        return connection.register("documents", documents).sql(sql).to_arrow_table()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_join, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.substring_dedup, queries_sql.WORDS_WITHOUT_REPEATED_PASSAGES),
        (queries.exact_dedup, queries_sql.EXACT_DUPLICATES),
    ],
    ids=["near", "substring", "exact"],
)
def test_deduplication_matches_reference_sql(spark, sample, query, sql):
    assert_same_rows(
        query(spark, sample), over(pq.read_table(sample / "documents.parquet"), sql)
    )


def test_token_digests_match_tiktoken(spark, sample):
    encode = reference_encoder().encode_ordinary
    encoded = (
        (doc["doc_id"], encode(doc["text"]), doc["text"])
        for doc in read(sample, "documents")
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert values(queries.byte_bpe_round_trip(spark, sample)) == sorted(expected)


def test_pii_detection_matches_reference_regexes(spark, sample):
    expected = []
    for doc in read(sample, "documents"):
        spans = find_reference_spans(doc["text"])
        counts, serialized = Counter(kind for kind, _, _ in spans), ",".join(
            ":".join(map(str, span)) for span in spans
        )
        expected.append(
            (
                doc["doc_id"],
                *(counts[kind] for kind in ("email", "ip", "card", "phone")),
                sha256(serialized),
            )
        )
    assert values(queries.personal_data(spark, sample).drop("spans")) == sorted(
        expected
    )


def test_nearest_neighbours_meet_recall_target(spark, data_dir):
    points = np.array(
        [row["embedding"] for row in read(data_dir / "sf0.1", "embeddings")]
    )
    results = values(queries.embedding_neighbours(spark, data_dir / "sf0.1"))
    assert compute_recall(results, points, range(0, len(points), 100)) >= 0.95


def test_page_texts_match_article_element_text(spark, sample):
    def extract_article_text(page_html: str) -> str:
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    texts = (
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in read(sample, "pages")
    )
    assert values(queries.page_texts(spark, sample)) == sorted(
        (*row, len(row[2])) for row in texts
    )


def test_source_mix_allocates_full_budget(spark, sample):
    mix_pdf = queries.source_mix(spark, sample).toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1),
        (queries.quality_scores, "quality", 4, 2),
    ],
    ids=["toxicity", "quality"],
)
def test_classifiers_meet_overall_and_per_class_holdout_accuracy(
    spark, data_dir, query, label, folds, fold
):
    scored_pdf = query(spark, data_dir / "sf0.1").toPandas()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored_pdf.doc_id
    ]
    holdout_pdf = scored_pdf[scored_pdf.held_out].merge(
        pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pandas()
    )
    # The sample contains some label noise, which affects the minority class most.
    is_correct = holdout_pdf.predicted == holdout_pdf[label]
    assert (
        is_correct.mean() > 0.985
        and is_correct.groupby(holdout_pdf[label]).mean().min() > 0.9
    )


def test_pipeline_filters_deduplicates_mixes_and_encodes_documents(
    spark, sample, monkeypatch
):
    stage_inputs = {}

    def capture_input(name, stage):
        return name, lambda session, docs, folder: stage(
            session, stage_inputs.setdefault(name, docs), folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(spark, str(sample))
    raw, filtered, exact_deduped, near_deduped, mixed = (
        docs.toArrow() for docs in stage_inputs.values()
    )
    assert (
        raw.schema
        == filtered.schema
        == exact_deduped.schema
        == near_deduped.schema
        == mixed.schema
    )

    def get_ids(table) -> list[int]:
        return sorted(table["doc_id"].to_pylist())

    accepted_ids = set(get_ids(filtered))
    assert (
        np.mean(
            [
                (row["doc_id"] in accepted_ids) == row["quality"]
                for row in read(sample, "labels")
            ]
        )
        > 0.99
    )
    assert get_ids(exact_deduped) == get_ids(
        over(filtered, f"FROM ({queries_sql.EXACT_DUPLICATES}) WHERE kept")
    )
    assert get_ids(near_deduped) == get_ids(
        over(
            exact_deduped,
            f"FROM ({queries_sql.NEAR_DUPLICATE_GROUPS}) WHERE doc_id = component_id",
        )
    )
    assert set(get_ids(mixed)) <= set(get_ids(near_deduped)) and len(
        mixed
    ) == pytest.approx(1.5 * len(near_deduped), rel=0.1)
    assert values(encoded_df, "doc_id", "round_trips") == [
        (doc_id, True) for doc_id in get_ids(mixed)
    ]
