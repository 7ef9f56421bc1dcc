"""Small synthetic corpora for the operator tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "hash",
    "block",
    "bitmap",
    "digest",
    "rank",
    "size",
    "count",
    "origin",
    "draw",
    "statistics",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\N{NO-BREAK SPACE}",
    "nul\0inside and 👍🏽 beyond the basic plane",
    "注文の画面が少し遅いです。",
    "x" * 300_000,
    "again " * 60_000,
)


def corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    ids, texts, sources = list(
        zip(*((*row, "web")[:3] for row in rows), strict=True)
    ) or ((), (), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns["source"] = pa.array(sources, pa.string())
    columns |= {
        name: pa.array([name] * len(ids), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def create_labels_df(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(list(labels), "doc_id long, label int")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` in which each edit replaces one word with zero, one or two random words."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(max(len(words), 1))
        words[index : index + 1] = random_words(rng, rng.choice((0, 1, 1, 2)))
    return words


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return {node: min(component) for node, component in components.items()}
