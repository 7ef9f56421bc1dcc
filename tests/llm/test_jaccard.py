import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import jaccard, postings, prefixes
from starsift.llm.components import connected_components
from starsift.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from starsift.session import temporary_config as spark_settings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    corpus,
    edited,
    random_words,
    find_connected_components,
    split_words,
)
from tests.support import values


def brute_force(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> list[tuple[int, ...]]:
    """Compare all pairs and return each document's id, shingle count, connected component and degree."""

    def build_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_groups_match_brute_force_on_clusters_chains_ties_and_edge_cases(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard, "CELL_SETS", 16)
    rng = random.Random(1)
    base_words, shared_prefix, chain_words = (
        random_words(rng, count) for count in (140, 70, 100)
    )
    word_lists = [edited(rng, base_words, rng.randrange(1, 6)) for _ in range(150)]
    word_lists += [
        shared_prefix + random_words(rng, rng.randrange(16)) for _ in range(80)
    ]
    for _ in range(40):
        word_lists.append(chain_words := edited(rng, chain_words, 2))
    for _ in range(30):
        short_doc = random_words(rng, rng.randrange(1, 14), vocabulary=3)
        word_lists += [short_doc, short_doc[1:], [word.upper() for word in short_doc]]
    # The first pair shares 8 of 10 shingles, exactly at the threshold; the second shares 7 of 9, just below it.
    first = random_words(rng, 14)
    second = random_words(rng, 13)
    word_lists += [first, first[:12], second, second[:11], ["É"], ["é"]]
    texts = [rng.choice((" ", "\n ")).join(words) for words in word_lists] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    groups_df = find_near_duplicate_groups(
        corpus(spark, texts_by_id.items()), count_links=count_links
    )
    assert values(groups_df) == [
        row if count_links else row[:-1] for row in brute_force(texts_by_id)
    ]


def test_custom_shingle_width_and_threshold_match_brute_force_when_all_tokens_are_frequent(
    spark,
):
    rng = random.Random(2)
    texts = {
        doc_id: " ".join(random_words(rng, rng.randrange(1, 40), vocabulary=40))
        for doc_id in range(200)
    }
    groups_df = find_near_duplicate_groups(
        corpus(spark, texts.items()), shingle_words=1, threshold=0.6, count_links=True
    )
    assert values(groups_df) == brute_force(texts, width=1, percent=60)


def test_drop_near_duplicates_keeps_lowest_id_per_group_null_ids_and_all_columns(spark):
    text = " ".join(random_words(random.Random(3), 60))
    docs_df = corpus(
        spark,
        [
            (5, text),
            (5, text),
            (5, "a"),
            (7, f"{text} more"),
            (None, text),
            (8, None),
            (9, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert values(deduplicated_df, "doc_id") == [None, 5, 5, 5, 8, 9]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).count() == 0


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.randoms(use_true_random=True),
    st.integers(1, 300),
    st.sampled_from([30, 50, 80, 95, 100]),
)
def test_sets_at_threshold_share_a_signature_indexed_by_smaller_set(
    rng, overlap, percent
):
    num_unshared = overlap * 100 // percent - overlap
    frequencies = rng.sample([2, 100, 5000], rng.randint(1, 3))
    tokens = sorted(
        (rng.choice(frequencies), rng.getrandbits(63))
        for _ in range(overlap + num_unshared)
    )
    # In the worst case, the unshared tokens are the rarest ones.
    if rng.random() < 0.5:
        rng.shuffle(tokens)
    unshared_tokens = rng.sample(tokens[:num_unshared], num_unshared)
    split_index = rng.randint(0, num_unshared // 2)

    def compute_signatures(members: list) -> dict[int, bool]:
        counts, hashes = zip(*sorted(members), strict=True)
        return prefixes.signatures(hashes, counts, len(members), Fraction(percent, 100))

    smaller = compute_signatures(tokens[num_unshared:] + unshared_tokens[:split_index])
    larger = compute_signatures(tokens[num_unshared:] + unshared_tokens[split_index:])
    assert any(
        is_indexed and signature in larger for signature, is_indexed in smaller.items()
    )


def test_frequent_tokens_produce_no_single_token_signatures_and_bounded_combinations():
    rng = random.Random(4)
    tokens = sorted(rng.getrandbits(63) for _ in range(20_000))
    signatures = prefixes.signatures(
        tokens, [5000] * len(tokens), len(tokens), Fraction(4, 5)
    )
    assert not signatures.keys() & set(tokens) and len(signatures) < 3 * len(tokens)


def test_hot_shingle_is_distributed_across_buckets():
    texts = pa.array(["the very same five words"] * 500)
    bucket_sizes = np.zeros(16)
    for start in range(0, 20_000, 500):
        packed_postings = postings.WordWindows(
            pa.array(range(start, start + 500)), texts, 5
        ).postings(16)
        np.add.at(
            bucket_sizes,
            packed_postings["bucket"].to_numpy(),
            [len(ids) // 8 for ids in packed_postings["doc_id"].to_pylist()],
        )
    assert bucket_sizes.max() < 0.25 * bucket_sizes.sum()


def test_connected_components_resolves_long_paths_and_hubs_across_partitions(spark):
    path = random.Random(5).sample(range(1000), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((5000, leaf) for leaf in range(2000, 2200)),
        (7000, 7000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = connected_components(
            spark.createDataFrame(edges, "node long, parent long").repartition(8)
        )
    assert values(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    "parameters", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_parameters(spark, parameters):
    with pytest.raises(ValueError):
        find_near_duplicate_groups(corpus(spark, []), **parameters)
