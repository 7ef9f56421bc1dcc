import random
import re
from collections import Counter

import pytest

from starsift.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, corpus
from tests.support import assert_same_rows, get_final_plan, values

CYCLE = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 10_000 + ["Z", "a", "é", None] * 1500 + ["tiny"] * 3
    return [
        (doc_id, "w " * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]


def redistribute_budget(
    sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    """Compute per-source targets, capping sources and redistributing the excess until none exceeds its limit."""
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        share = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_limit = {
            name: max_repeats * sizes[name]
            for name in uncapped
            if share * weights[name] > max_repeats * sizes[name]
        }
        if not over_limit:
            return capped | {source: share * weights[source] for source in uncapped}
        capped |= over_limit


def test_each_source_is_within_half_a_document_of_redistributed_target(spark, rows):
    plan_df = plan_mix(corpus(spark, rows), CYCLE)
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in plan_df.collect():
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        targets[row.source] = row.target
        assert 0 <= row.copies <= 2
    weights = dict(
        zip(["Z", "a", "hot", "tiny", "é", None], (3, 1, 2) * 2, strict=True)
    )
    assert targets == pytest.approx(redistribute_budget(sizes, weights, 1.5, 2))
    assert all(
        abs(sampled_sizes[source] - target) <= 19.5
        for source, target in targets.items()
    )
    assert_same_rows(plan_df, plan_mix(corpus(spark, rows[::-1], partitions=7), CYCLE))


def test_larger_budget_yields_superset_without_shuffle(spark, rows, tmp_path):
    corpus(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    small_df, large_df = (
        mix_documents(docs, MixConfig({"hot": 3, None: 1}, budget))
        for budget in (0.1, 0.2)
    )
    assert set(values(small_df, "doc_id")) < set(values(large_df, "doc_id"))
    assert set(values(large_df, "source")) == {"hot", None}
    assert not re.search(
        "Exchange hashpartitioning|Sort|Python|Arrow|ExistingRDD",
        get_final_plan(large_df),
    )


def test_edge_case_rows_are_repeated_unchanged_when_budget_exceeds_corpus(spark):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, " ", "wordless"),
    ]
    mixed_df = mix_documents(
        corpus(spark, edge_cases), MixConfig([1], budget=5, max_repeats=2)
    )
    assert Counter(map(tuple, mixed_df.collect())) == Counter(
        [(*row, "web", *CONFLICTING_COLUMNS) for row in edge_cases[:-1]] * 2
    )


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(corpus(spark, []), CYCLE).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig({"web": -1})
