"""Queries that run the operators with fixed parameters on corpus tables stored as ``<folder>/<name>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.byte_bpe import Vocabulary
from starsift.llm.exact_dedup import mark_exact_duplicates
from starsift.llm.html_extraction import fit_block_weights, extract_main_text
from starsift.llm.jaccard import find_near_duplicate_groups
from starsift.llm.mixing import MixConfig, plan_mix
from starsift.llm.neighbours import nearest_neighbours
from starsift.llm.pii import detect_pii
from starsift.llm.quality import fit_quality_model, score_quality
from starsift.llm.rules import RuleEnsemble
from starsift.llm.substring_dedup import remove_repeated_passages
from starsift.llm.toxicity import fit_toxicity_model, score_toxicity
from starsift.operators.sizes import repartition_small_input

DECISION_THRESHOLD = 0.7
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return repartition_small_input(
        spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
    )


def load_multilingual_vocabulary(
    spark: SparkSession, tokenizer_folder: str | None = None
) -> Vocabulary:
    """Load the ``RANK_FILE`` vocabulary from ``tokenizer_folder``, falling back to ``$TOKENIZER_DIR``."""
    folder = tokenizer_folder or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return Vocabulary.from_rank_file(spark, f"{folder}/{RANK_FILE}")


def train_quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Fit the quality model on the folder's documents, holding out a quarter of the labels."""
    return fit_quality_model(
        read_table(spark, folder),
        _read_training_labels(spark, folder, "quality", _in_fold(2, of=4)),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 over five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder), shingle_words=5, threshold=0.8
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` third of the labels."""
    docs = read_table(spark, folder)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, folder, "toxic", held_out)
    )
    return _to_predictions(score_toxicity(docs, model), held_out)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = load_multilingual_vocabulary(spark).encode("text", decoded=True)
    return (
        read_table(spark, folder)
        .select("doc_id", encoded.alias("tokens"))
        .selectExpr(
            "doc_id",
            "bigint(size(tokens.ids)) AS n_tokens",
            "sha2(concat_ws(',', CAST(tokens.ids AS array<string>)), 256) AS ids_sha256",
            "sha2(tokens.decoded, 256) AS decoded_sha256",
        )
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, folder), window_words=50
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the four main kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detect_pii(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document under ``MIX_CONFIG``, with its source's size and target."""
    plan_df = plan_mix(read_table(spark, folder), MIX_CONFIG)
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "source"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    marked_df = mark_exact_duplicates(read_table(spark, folder))
    return marked_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, folder, "pages")
    texts_df = pages.select(
        "page_id",
        "url",
        extract_main_text("html", fit_block_weights(pages)).alias("text"),
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` quarter of the labels."""
    return _to_predictions(
        score_quality(read_table(spark, folder), train_quality_model(spark, folder)),
        _in_fold(2, of=4),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _read_training_labels(
    spark: SparkSession, folder: str, label_column: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_column).alias("label"))
    )


def _to_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
