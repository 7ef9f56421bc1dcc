"""Score document quality with a small set of interpretable rules over text statistics.

Scoring needs no shuffle and handles each row independently, regardless of its id. A text with no words gets 0 for
every statistic and is scored by the same rules as any other.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm import batches
from starsift.llm.fitting import sample_labelled_texts
from starsift.llm.rules import RuleEnsemble, fit_rule_ensemble

# Each pattern defines one statistic: the fraction of a text's words that match it.
WORD_TYPE_PATTERNS = {
    "upper_case_words": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "letterless_words": r"^\PL+$",
    "digit_words": r"\pN",
    "symbol_words": r"[\pS#%&*@\\_]",
    "punctuation_run_words": r"[\pP\pS]{2}",
    "sentence_ends": r"[\pL\pN][.!?]$",
    "short_words": r"^\pL{1,3}[,.]?$",
}
STATISTICS = (
    "words",
    "word_length",
    "line_words",
    "repeated_words",
    "repeated_triples",
    "doubled_words",
    "top_word",
    *WORD_TYPE_PATTERNS,
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 10_000
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``rows_per_class`` documents per class.

    ``labels`` has ``doc_id`` and ``label`` columns, where label 1 means high quality.
    """
    sample_df = sample_labelled_texts(docs, labels, rows_per_class)
    features_df = sample_df.select(
        "doc_id", "label", text_statistics("text").alias("of")
    ).select("doc_id", "label", "of.*")
    table = features_df.toArrow().sort_by("doc_id")
    return fit_rule_ensemble(
        {name: table[name].to_numpy() for name in STATISTICS}, table["label"].to_numpy()
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id``, text ``statistics`` and ``score``, the probability that it is high quality."""
    features_df = docs.select("doc_id", text_statistics("text").alias("statistics"))
    return features_df.withColumn("score", model.score(F.col("statistics")))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all input columns."""
    features_df = docs.select(
        F.struct("*").alias("row"), text_statistics("text").alias("statistics")
    )
    return features_df.filter(model.score(F.col("statistics")) >= min_score).select(
        "row.*"
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the ``STATISTICS``: word count, mean word and line lengths, and word fractions."""
    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    return batches.make_text_udf(lambda: _compute_statistics, f"struct<{fields}>")(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words, word_counts = batches.split_words(texts)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = np.repeat(np.arange(len(texts)), word_counts)
    non_empty_rows = np.flatnonzero(word_counts)

    def aggregate_and_normalise(
        values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        result = np.zeros(len(texts))
        result[non_empty_rows] = (
            reducer.reduceat(
                values,
                batches.lengths_to_starts(word_counts)[non_empty_rows],
                dtype=np.int64,
            )
            / word_counts[non_empty_rows]
        )
        return result

    # A word's id is the batch position of its first occurrence in its text, so ids are never shared across texts.
    positions = np.arange(len(codes))
    word_ids = batches.first_occurrence_indices(
        row_indices * len(encoded.dictionary) + codes
    )
    trigram_hashes = batches.hash_ngrams(
        batches.mix_bits(np.concatenate([[-2, -1], word_ids])), 3
    )
    stats = {
        "words": word_counts.astype(float),
        "word_length": aggregate_and_normalise(
            pc.utf8_length(encoded.dictionary).to_numpy()[codes]
        ),
        "line_words": word_counts / (pc.count_substring(texts, "\n").to_numpy() + 1),
        "repeated_words": aggregate_and_normalise(word_ids != positions),
        "repeated_triples": aggregate_and_normalise(
            batches.first_occurrence_indices(trigram_hashes) != positions
        ),
        "doubled_words": aggregate_and_normalise(np.diff(word_ids, prepend=-1) == 0),
        "top_word": aggregate_and_normalise(
            np.bincount(word_ids, minlength=len(word_ids)) - 1, np.maximum
        ),
    }
    for name, pattern in WORD_TYPE_PATTERNS.items():
        stats[name] = aggregate_and_normalise(
            pc.match_substring_regex(encoded.dictionary, pattern).to_numpy(False)[codes]
        )
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)
