"""Mix sources to target weights by hash thresholds, in built-in functions only.

A source that must give 1.3 times its words gives every document once, and once more those whose hash lies below
a threshold. The threshold comes from a histogram of words by hash bucket, of which only the bucket on the boundary
is refined. No documents are sorted or shuffled, reruns agree, and the mixes of growing budgets are nested.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.columns import WORD_PATTERN, text_or_empty
from starsift.llm.tables import stored

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_DRAW_BITS = 60
_LEVEL_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """What to take from the sources of a corpus, counted in words.

    ``weights`` maps sources to their weight, any other weighing nothing; a sequence is dealt out in a cycle to the
    sources in code-point order, null last. They share ``budget`` times all words. No document is taken more than
    ``max_repeats`` times, and what a source cannot give is shared among the others by weight.

    Documents are taken whole, so a source misses its target by half a document at most. Null is a source like
    any other, and one without words gives nothing. Rows equal in id and text are taken equally often.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "a mix needs weights and a budget of 0 or more, and at least one repeat"
            )


def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Per row: ``doc_id``, ``source``, ``size``, its source's ``source_size`` and ``target``, and its ``copies``."""
    sizes = _compute_document_sizes(docs, mix)
    planned = sizes.join(_compute_sampling_thresholds(sizes, mix), "origin")
    return planned.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        _copies().alias("copies"),
    )


def mix_documents(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Each row as many times as the mix takes it."""
    drawn = docs.select(F.struct("*").alias("row"), *_source_key_and_draw(mix))
    planned = drawn.join(
        _compute_sampling_thresholds(_compute_document_sizes(docs, mix), mix), "origin"
    )
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), _copies()))).select(
        "row.*"
    )


def _source_key_and_draw(mix: MixConfig) -> list[Column]:
    """The source inside a struct, where null joins like any value, and the document's repeatable random number."""
    draw = F.xxhash64(F.lit(mix.seed), F.col("doc_id").cast("long"), "text")
    return [
        F.struct("source").alias("origin"),
        F.shiftrightunsigned(draw, 64 - _DRAW_BITS).alias("draw"),
    ]


def _copies() -> Column:
    return (F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")).cast(
        "int"
    )


def _compute_document_sizes(docs: DataFrame, mix: MixConfig) -> DataFrame:
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return stored(
        docs.select("doc_id", size.alias("size"), *_source_key_and_draw(mix)), "sizes"
    )


def _source_weight(mix: MixConfig) -> Column:
    source = F.col("origin.source")
    if isinstance(mix.weights, Mapping):
        given = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in mix.weights.items()
        )
        return F.coalesce(*given, F.lit(0.0))
    position = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.get(
        F.lit([float(weight) for weight in mix.weights]), position % len(mix.weights)
    )


def _compute_source_targets(sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Per source: its ``target``, the full ``epochs`` in it, and the words still ``missing`` after them.

    Sources fill up in the order of their cap per weight. Supposing that all before one are full gives a share per
    weight for the rest, and the true share is the greatest of those. The windows hold one row per source.
    """
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumns(
        {
            "weight": _source_weight(mix),
            "cap": F.col("source_size") * float(mix.max_repeats),
        }
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.try_divide("cap", "weight").asc_nulls_last(), "origin")
    used = F.coalesce(
        F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    emptying = Window.orderBy(
        F.try_divide("cap", "weight").desc_nulls_first(), F.desc("origin")
    )
    share = F.try_divide(
        mix.budget * F.sum("source_size").over(everything) - used,
        F.sum("weight").over(emptying),
    )
    target = F.least(
        "cap", F.col("weight") * F.coalesce(F.max("share").over(everything), F.lit(0.0))
    )
    return (
        sources.withColumn("share", share)
        .select("origin", "source_size", target.alias("target"))
        .withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("missing", F.expr("target - epochs * source_size"))
    )


def _compute_sampling_thresholds(sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """The targets, with the ``threshold`` below which a draw earns one more copy. Broadcast if small enough."""
    targets = stored(_compute_source_targets(sizes, mix), "targets")
    plan_bytes = (
        targets.selectExpr(
            "sum(64 + coalesce(octet_length(origin.source), 0))"
        ).first()[0]
        or 0
    )
    share_out = F.broadcast if plan_bytes <= MAX_BROADCAST_BYTES else lambda rows: rows

    by_bucket = Window.partitionBy("origin").orderBy("bucket")
    boundaries = targets.filter("missing > 0").withColumn("bucket", F.lit(0))
    for shift in range(_DRAW_BITS - _LEVEL_BITS, -1, -_LEVEL_BITS):
        histogram = (
            sizes.join(
                share_out(boundaries.select("origin", "bucket", "missing")), "origin"
            )
            .filter(F.shiftright("draw", shift + _LEVEL_BITS) == F.col("bucket"))
            .groupBy("origin", "missing", F.shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                (F.min("draw") < F.max("draw")).alias("divisible"),
            )
            .withColumn(
                "missing",
                F.col("missing") - (F.sum("words").over(by_bucket) - F.col("words")),
            )
        )
        boundaries = stored(
            histogram.filter("missing >= 0 AND missing < words"), "boundaries"
        )
        if boundaries.filter("divisible").isEmpty():
            break
    # What is left on the boundary is one document, which is taken if that comes nearer to the target.
    found = boundaries.selectExpr(
        "origin", f"shiftleft(bucket + int(2 * missing >= words), {shift}) AS threshold"
    )
    return share_out(targets.join(found, "origin", "left").fillna({"threshold": 0}))
