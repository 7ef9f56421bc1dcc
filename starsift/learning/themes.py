"""Unsupervised discovery of themes in review text, as candidates for the topic list.

Words in a stock phrase co-occur within one sentence, whereas words in a theme recur across sentences. Spark
therefore counts the texts in which two words occur in *neighbouring* sentences, keeps the pairs that co-occur
significantly more often than chance, and factorises that sparse matrix into non-negative themes with distributed
alternating least squares (ALS). The vocabulary is not capped, and neither the matrix nor its factors are collected.
"""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.privacy import EMAIL, may_match
from starsift.functions.text import sentences, tokenize_string
from starsift.operators.joins import skew_aware_join
from starsift.operators.pairing import aggregate_by
from starsift.session import materialize

# Split long sentences and pair each with only the next few, so the pair count grows linearly with text length.
_MAX_SENTENCE_WORDS = 16
_LOOKAHEAD_SENTENCES = 3
# Threshold on the ratio of observed to expected co-occurrences of a word pair.
_MIN_LIFT = 1.5
_WORDS_PER_BLOCK = 5_000


def discover_themes(
    reviews: DataFrame,
    *,
    themes: int = 24,
    leading_words: int = 8,
    languages: Sequence[str] = ("english", "german", "french", "spanish", "dutch"),
) -> DataFrame:
    """Return each theme's top words and the number of ``reviews`` that fit it best, numbering themes largest first.

    Email addresses and stop words in the given ``languages`` are ignored. Duplicate texts count once when fitting
    the themes. A word's ``weight`` is its share of the theme's total loading.
    """
    texts_df = materialize(_tokenize_distinct_texts(reviews, languages), "sentences")
    loadings_df = _factorise(
        materialize(_compute_word_associations(texts_df), "associations"), themes
    )
    text_words_df = texts_df.selectExpr(
        "text_id", "copies", "explode(array_distinct(flatten(sentences))) AS word"
    )
    scores_df = aggregate_by(
        text_words_df.join(loadings_df, "word"),
        ["text_id", "copies", "factor"],
        "sum(loading) AS fit",
    )
    assignments_df = aggregate_by(
        scores_df,
        ["text_id", "copies"],
        "max(struct(round(fit, 9), factor)).factor AS factor",
    )
    # The unpartitioned window only processes one row per theme.
    theme_sizes_df = (
        aggregate_by(loadings_df, ["factor"], "sum(loading) AS total")
        .join(
            aggregate_by(assignments_df, ["factor"], "sum(copies) AS reviews"), "factor"
        )
        .withColumn(
            "theme",
            F.row_number().over(Window.orderBy(F.desc("reviews"), "factor")) - 1,
        )
    )
    word_rank = F.row_number().over(
        Window.partitionBy("factor").orderBy(F.desc("loading"), "word")
    )
    top_words_df = (
        loadings_df.withColumn("place", word_rank)
        .filter(F.col("place") <= leading_words)
        .join(theme_sizes_df, "factor")
    )
    return top_words_df.selectExpr(
        "theme", "place", "word", "round(loading / total, 6) AS weight", "reviews"
    )


def _tokenize_distinct_texts(reviews: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each distinct text's number of ``copies`` and the distinct words in each of its ``sentences``."""
    stop_words = (
        word
        for language in languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    )
    stop_words_sql = ", ".join(
        f"'{token}'"
        for token in sorted(
            {token for word in stop_words for token in tokenize_string(word)}
        )
    )
    review = F.col("review")
    cleaned_text = F.when(may_match(review, [EMAIL]), EMAIL.remove(review)).otherwise(
        review
    )
    content_words_sql = f"transform(sentences, words -> filter(words, word -> word NOT IN ('', {stop_words_sql or "''"})))"
    chunk_sql = f"""words -> transform(
        sequence(1, size(words), {_MAX_SENTENCE_WORDS}), start -> array_distinct(slice(words, start, {_MAX_SENTENCE_WORDS})))"""
    return (
        aggregate_by(
            reviews.filter(review.isNotNull()), ["review"], "count(*) AS copies"
        )
        .select(
            F.monotonically_increasing_id().alias("text_id"),
            "copies",
            sentences(cleaned_text).alias("sentences"),
        )
        .withColumn(
            "sentences",
            F.expr(
                f"flatten(transform(filter({content_words_sql}, words -> size(words) > 0), {chunk_sql}))"
            ),
        )
    )


def _compute_word_associations(texts: DataFrame) -> DataFrame:
    """Return significantly co-occurring (``word``, ``other``) pairs in both orders, with their ``excess`` score."""
    lookahead_sql = f"flatten(slice(sentences, place + 2, {_LOOKAHEAD_SENTENCES}))"
    pairs_sql = f"""array_distinct(flatten(transform(sentences, (words, place) -> flatten(transform(words, word ->
        transform({lookahead_sql}, other -> least(word, other) || ' ' || greatest(word, other)))))))"""
    pair_counts_df = aggregate_by(
        texts.selectExpr(f"explode_outer({pairs_sql}) AS pair").dropna(),
        ["pair"],
        "count(*) AS met",
    )
    word_pairs_df = pair_counts_df.selectExpr("met", "split(pair, ' ') AS ends")
    symmetric_df = word_pairs_df.selectExpr(
        "met", "explode(array_distinct(array(ends, reverse(ends)))) AS ends"
    )
    cooccurrences_df = materialize(
        symmetric_df.selectExpr("ends[0] AS word", "ends[1] AS other", "met"),
        "meetings",
    )
    total, vocab_size = cooccurrences_df.agg(
        F.sum("met"), F.count_distinct("word")
    ).first()
    expected_df = _with_marginal_sums(cooccurrences_df, "met").withColumn(
        "expected", F.expr(f"word_sum * (other_sum / {total or 1})")
    )
    # Correct for multiple comparisons: the likelihood ratio must exceed the maximum a word's pairs reach by chance.
    is_significant = f"met * ln(met / expected) - (met - expected) > ln({vocab_size}) AND met > {_MIN_LIFT} * expected"
    excess_sql = "(met - expected) / sqrt(met + expected) AS excess"
    return expected_df.filter(is_significant).selectExpr("word", "other", excess_sql)


def _with_marginal_sums(pairs: DataFrame, column: str) -> DataFrame:
    """Add the marginal sums of ``column`` for each pair's ``word`` and ``other``."""
    sums_df = aggregate_by(pairs, ["word"], f"sum({column}) AS word_sum")
    return skew_aware_join(
        skew_aware_join(pairs, sums_df, ["word"]),
        sums_df.toDF("other", "other_sum"),
        ["other"],
    )


def _factorise(associations: DataFrame, themes: int) -> DataFrame:
    """Factorise the association matrix and return each ``word``'s positive ``loading`` on each ``factor``."""
    words_df = associations.select("word").distinct()
    vocab_size = words_df.count()
    if not vocab_size:
        return words_df.selectExpr("word", "0 AS factor", "0D AS loading")
    num_blocks = vocab_size // _WORDS_PER_BLOCK + 1
    block_id = F.pmod(F.hash("word"), F.lit(num_blocks))
    word_id = (
        F.row_number().over(Window.partitionBy(block_id).orderBy("word")) * num_blocks
        + block_id
    )
    word_ids_df = materialize(words_df.withColumn("id", word_id), "words")
    # Normalise by degree so that highly connected words do not dominate every theme.
    strength = F.expr("excess / pow(word_sum * other_sum, 0.25)").alias("strength")
    # Self-loops let one factor explain a tight cluster that would otherwise need one factor per word.
    self_loops_df = aggregate_by(
        associations, ["word"], "word AS other", "max(excess) AS excess"
    )
    edges_df = associations.filter("word != other").union(self_loops_df)
    matrix_df = (
        _with_marginal_sums(edges_df, "excess")
        .join(word_ids_df, "word")
        .join(word_ids_df.toDF("other", "partner"), "other")
    )
    als = ALS(
        rank=themes,
        userCol="id",
        itemCol="partner",
        ratingCol="strength",
        implicitPrefs=True,
        nonnegative=True,
        alpha=10.0,
        regParam=0.1,
        maxIter=12,
        seed=0,
    ).setNumBlocks(num_blocks)
    model = als.fit(materialize(matrix_df.select("id", "partner", strength), "matrix"))
    degrees_df = aggregate_by(associations, ["word"], "sum(excess) AS ties")
    factors_df = model.userFactors.join(
        model.itemFactors.toDF("id", "mirrored"), "id"
    ).join(word_ids_df, "id")
    products_sql = (
        "posexplode(zip_with(features, mirrored, (a, b) -> a * b)) AS (factor, part)"
    )
    loadings_df = (
        factors_df.join(degrees_df, "word")
        .selectExpr("word", "ties", products_sql)
        .filter("part > 0.001")
    )
    return materialize(
        loadings_df.selectExpr("word", "factor", "part * sqrt(ties) AS loading"),
        "loadings",
    )
