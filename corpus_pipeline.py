"""Build a tokenised training corpus: quality filtering, exact and near deduplication, source mixing and encoding.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the corpus tables.
Every stage except the last preserves its input columns, regardless of their names. Text is never truncated,
null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.llm.exact_dedup import drop_exact_duplicates
from starsift.llm.jaccard import drop_near_duplicates
from starsift.llm.mixing import mix_documents
from starsift.llm.quality import drop_low_quality
from starsift.llm.queries import (
    DECISION_THRESHOLD,
    MIX_CONFIG,
    load_multilingual_vocabulary,
    train_quality_model,
    read_table,
)
from starsift.llm.tables import stored


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured. The setting persists for the rest of the session."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, None) or "4m")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Classification uses only the text, so duplicate rows and rows with a null id or source get no special handling.
    """
    _configure_arrow_batch_size(spark)
    return drop_low_quality(
        docs, train_quality_model(spark, sf_dir), DECISION_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id (nulls last).

    All texts with no words count as duplicates of each other, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Rows with a null id or no words are retained. Rows sharing an id are kept or dropped together, based on ``max(text)``.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source contributes its target share of the word count.

    Null is treated as a separate source. Rows with the same id, text and source are sampled the same number of
    times, and a source with no words contributes no rows.
    """
    return mix_documents(docs, MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` and flag whether they decode to the original. Empty text produces no ids."""
    _configure_arrow_batch_size(spark)
    tokens = load_multilingual_vocabulary(spark).encode("text", decoded=True)
    return docs.select("doc_id", "source", "text", tokens.alias("tokens")).selectExpr(
        "doc_id",
        "source",
        "tokens.ids",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written to the shared directory and read back."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
