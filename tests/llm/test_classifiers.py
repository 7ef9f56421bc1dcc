"""Tests for the toxicity and quality classifiers. The language, insults and low-quality text are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm.fitting import sample_labelled_texts
from starsift.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from starsift.llm.rules import fit_rule_ensemble
from starsift.llm.toxicity import WINDOW_SLOTS, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    corpus,
    create_labels_df,
)
from tests.support import values

SYLLABLES = "ba ke li mo nu ra se ti vo".split()


def prose(chance: random.Random, num_words: int) -> list[str]:
    return [
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(num_words)
    ]


def add_insults(chance: random.Random, words: list[str]) -> list[str]:
    for index in chance.sample(range(len(words)), max(3, len(words) // 40)):
        words[index] = chance.choice(
            ["Grumz!", "“zork”", f"pfui{chance.choice(SYLLABLES)}"]
        )
    return words


def corrupt_words(chance: random.Random, words: list[str]) -> list[str]:
    corruptions = (
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word} " * 8,
    )
    return list(map(chance.choice(corruptions), words))


def examples(corrupt_fn) -> tuple[list[tuple[int, str]], list[int]]:
    """Return 300 documents and their labels. Every third is passed through ``corrupt_fn`` and labelled 1."""
    rng = random.Random(0)
    is_corrupted = [int(doc_id % 3 == 0) for doc_id in range(300)]
    texts = [prose(rng, rng.randrange(20, 300)) for _ in is_corrupted]
    return [
        (n, " ".join(corrupt_fn(rng, words) if is_corrupted[n] else words))
        for n, words in enumerate(texts)
    ], is_corrupted


def test_toxicity_model_generalizes_and_detects_insults_at_end_of_long_text(spark):
    rows, is_toxic = examples(add_insults)
    model = fit_toxicity_model(
        corpus(spark, rows), create_labels_df(spark, enumerate(is_toxic[:180]))
    )
    rng = random.Random(1)
    long_text = " ".join(prose(rng, 30_000))
    holdout_rows = [
        *rows[180:],
        (300, long_text),
        (301, f"{long_text} {' '.join(add_insults(rng, prose(rng, 2000)))}"),
    ]
    scores = values(
        score_toxicity(
            corpus(spark, [*holdout_rows, *enumerate(EDGE_CASE_TEXTS, 400)]), model
        ),
        "doc_id",
        "score",
    )
    assert [score >= 0.7 for _, score in scores] == [
        *is_toxic[180:],
        0,
        1,
        *[0] * len(EDGE_CASE_TEXTS),
    ]


def test_detects_insult_at_every_window_offset_and_scores_consecutive_insults_as_toxic(
    spark,
):
    rows, is_toxic = examples(add_insults)
    model = fit_toxicity_model(
        corpus(spark, rows), create_labels_df(spark, enumerate(is_toxic))
    )
    shifted_texts = [
        "ba " * offset + "zork" + " ke" * 20 for offset in range(2 * WINDOW_SLOTS)
    ]
    assert values(
        score_toxicity(corpus(spark, enumerate(shifted_texts)), model), "hits"
    ) == [1] * len(shifted_texts)
    (result,) = score_toxicity(
        corpus(spark, [(1, "zork grumz zork" + " ke" * 100)]), model
    ).collect()
    assert result.hits == 2 and result.score >= 0.7


def test_quality_model_learns_few_rules_and_drops_low_quality_documents(spark):
    rows, is_corrupted = examples(corrupt_words)
    model = fit_quality_model(
        corpus(spark, rows),
        create_labels_df(spark, [(n, 1 - is_corrupted[n]) for n in range(180)]),
    )
    assert 0 < len(model.weights) <= 12
    filtered_df = drop_low_quality(corpus(spark, rows[180:]), model, min_score=0.7)
    assert values(filtered_df) == [
        (*row, "web", *CONFLICTING_COLUMNS)
        for row in rows[180:]
        if not is_corrupted[row[0]]
    ]


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_toxicity_model, score_toxicity), (fit_quality_model, score_quality)],
)
@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, 0), (3, 1), (3, 0), (4, None), (5, 7), (8, 0), (None, 1)]],
)
def test_scores_every_row_with_edge_case_rows_and_labels(spark, fit, score, labels):
    docs_df = corpus(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")])
    model = fit(docs_df, create_labels_df(spark, labels))
    scores = values(score(docs_df, model), "score")
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= value <= 1 for value in scores
    )
    assert labels or set(scores) == {0.5}
    assert score(corpus(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(doc_id, str(doc_id)) for doc_id in range(900)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(2000)]
    first, second = (
        values(
            sample_labelled_texts(
                corpus(spark, rows, n), create_labels_df(spark, labels), 30
            )
        )
        for n in (1, 7)
    )
    assert (
        first == second
        and sorted(label for _, label, _ in first) == [0] * 30 + [1] * 30
    )


def test_computes_statistics_per_document(spark):
    docs_df = corpus(
        spark,
        [(1, "a b c a b c c\nWOW!! 42 end."), (2, None), (3, "a b c")],
        partitions=1,
    )
    noisy_stats, empty_stats, short_stats = (
        row[1].asDict()
        for row in sorted(docs_df.select("doc_id", text_statistics("text")).collect())
    )
    expected = {
        "words": 10,
        "line_words": 5,
        "repeated_words": 0.4,
        "repeated_triples": 0.1,
        "doubled_words": 0.1,
    }
    assert (
        noisy_stats.items()
        >= (
            expected | {"top_word": 0.2, "upper_case_words": 0.1, "sentence_ends": 0.1}
        ).items()
    )
    assert (
        set(empty_stats.values()) == {0}
        and short_stats["repeated_words"] == short_stats["repeated_triples"] == 0
    )


def test_lasso_learns_conjunction_and_compiled_rules_apply_it(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(600) for name in ("x", "y", "noise")}
    model = fit_rule_ensemble(
        features, ((features["x"] > 0.5) & (features["y"] <= 0.4)).astype(int)
    )
    assert {
        condition.feature
        for condition in max(model.weights, key=lambda rule: abs(model.weights[rule]))
    } == {"x", "y"}
    grid_df = spark.createDataFrame(
        [(x, y, 0.5) for x in (0.2, 0.8) for y in (0.1, 0.9)], list(features)
    )
    scores = [
        score
        for _, _, score in values(
            grid_df.select("x", "y", model.score(F.struct(*features)))
        )
    ]
    assert scores == pytest.approx([0, 0, 1, 0], abs=0.02)
