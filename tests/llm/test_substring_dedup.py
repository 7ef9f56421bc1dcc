import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starsift.llm import substring_dedup
from starsift.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, corpus, edited, random_words, split_words
from tests.support import values


def brute_force(texts: dict[int, str | None], width: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                deduped_text,
            )
        )
    return rows


def run_substring_dedup(spark, texts: dict[int, str | None], width: int) -> list[tuple]:
    rows = remove_repeated_passages(corpus(spark, texts.items()), width).collect()
    return sorted(
        (*row[:3], [pos for span in row.removed for pos in range(*span)], row.text)
        for row in rows
    )


def test_matches_brute_force_on_shared_nested_and_edge_case_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_WORDS", 300)
    rng = random.Random(1)
    passage = random_words(rng, 130)
    long_doc = random_words(rng, 3000)

    def generate_filler() -> list[str]:
        return random_words(rng, rng.randrange(30))

    def sample_excerpt() -> list[str]:
        start = rng.randrange(80)
        return passage[start : start + rng.choice((49, 50, 51, 80))]

    word_lists = [
        generate_filler() + sample_excerpt() + generate_filler() + sample_excerpt()
        for _ in range(60)
    ]
    word_lists += [passage + generate_filler() + sample_excerpt() for _ in range(10)]
    word_lists += [edited(rng, long_doc, edits) for edits in (0, 0, 5, 60)] + [
        ["y" * 100_000, *passage]
    ] * 2
    texts = [rng.choice((" ", "\t\n")).join(words) for words in word_lists] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    assert run_substring_dedup(spark, texts_by_id, 50) == brute_force(texts_by_id, 50)


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 3000), (5, 5), (11, 2)])
def test_matches_brute_force_with_repeats_within_documents(spark, width, vocabulary):
    rng = random.Random(width)

    def generate_text() -> str:
        words = random_words(rng, rng.randrange(1, 50), vocabulary)
        return " ".join(words + words[rng.randrange(len(words)) :][: rng.randrange(30)])

    texts = {doc_id: generate_text() for doc_id in range(120)}
    assert run_substring_dedup(spark, texts, width) == brute_force(texts, width)


def test_duplicate_rows_do_not_self_match_and_null_ids_are_ignored(spark):
    docs = corpus(spark, [(1, "a b c"), (1, "a b c"), (None, "x y"), (2, "x y A b c")])
    assert values(remove_repeated_passages(docs, 2), "doc_id", "text") == [
        (1, "a b c"),
        (2, "x y A"),
    ]


def test_task_retries_do_not_change_results(spark):
    @F.udf
    def fail_first_attempt(text):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the machine is going down")
        return text

    docs = spark.range(0, 4, 1, 2).select(
        F.col("id").alias("doc_id"),
        fail_first_attempt(F.expr("'a b ' || id")).alias("text"),
    )
    assert values(remove_repeated_passages(docs, 2), "doc_id", "text") == [
        (0, "a b 0"),
        (1, "1"),
        (2, "2"),
        (3, "3"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(corpus(spark, [])).count() == 0
