from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.learning.lexicon import learn_lexicon
from starsift.learning.segments import segment_reviews
from starsift.learning.text_models import train_sentiment_model, train_topic_model
from starsift.learning.themes import discover_themes
from starsift.plans.learning import HELD_OUT_FROM, discover_topics, star_drivers
from starsift.plans.shared_sql import DAY, columns, latest_texts_sql
from starsift.schemas import COMPLAINT_SCORES, COMPLAINTS, NEEDS, REVIEWS, SENTIMENT
from starsift.scoring.lexicon import LexiconScorer
from starsift.sources.dataset import Dataset
from starsift.sources.table import Table
from tests.support import assert_same_rows, create_df, review, run_sql, scores, values

HOLDOUT_SQL = latest_texts_sql(selection=f"{DAY} >= DATE '{HELD_OUT_FROM}'")
EARLY_DATE = "2024-01-01T00:00:00"


def generate_synthetic_words(count: int) -> list[str]:
    return [
        "q" + "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), count)
    ]


def test_sentiment_model_outperforms_mean_baseline_on_holdout(spark, sample, tmp_path):
    tables = Dataset(spark, sample).tables("reviews", "review_sentiment")
    result = train_sentiment_model(*tables, model=tmp_path, held_out_from=HELD_OUT_FROM)
    ground_truth = run_sql(
        sample,
        f"""SELECT market, id, avg(sentiment_score) AS label
            FROM {HOLDOUT_SQL} LEFT JOIN review_sentiment USING (market, id) GROUP BY ALL""",
    ).to_pandas()
    joined = result.predictions.toPandas().merge(
        ground_truth, how="outer", validate="one_to_one"
    )
    assert (
        len(joined) == len(ground_truth) and joined.predicted_score.between(-1, 1).all()
    )
    metrics = result.quality.first()
    assert metrics.mean_absolute_error == pytest.approx(
        (joined.predicted_score - joined.label).abs().mean()
    )
    assert metrics.mean_absolute_error < 0.6 * metrics.baseline_error


def test_topic_model_has_high_auc_on_holdout(spark, sample, tmp_path):
    tables = Dataset(spark, sample).tables("reviews", "review_complaints")
    result = train_topic_model(*tables, model=tmp_path, held_out_from=HELD_OUT_FROM)
    max_exprs = ", ".join(f'max("{label}") AS "{label}"' for label in COMPLAINTS)
    query = f"SELECT market, id, {max_exprs} FROM {HOLDOUT_SQL} LEFT JOIN review_complaints USING (market, id) GROUP BY ALL"
    ground_truth = run_sql(sample, query).to_pandas()
    joined = result.predictions.toPandas().merge(ground_truth, how="outer")
    assert (
        len(joined) == 6 * len(ground_truth) and joined.probability.between(0, 1).all()
    )
    reported_auc = dict(values(result.quality, "label", "area_under_curve"))
    for label, rows in joined.groupby("label"):
        positive, negative = (
            rows.probability[mask].to_numpy()
            for mask in (rows[label] >= 0.5, rows[label] < 0.5)
        )
        auc = (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2
        assert auc > 0.88
        assert reported_auc[label] == pytest.approx(auc, abs=0.002)


@pytest.mark.parametrize(
    ("train", "schema", "column"),
    [
        (train_sentiment_model, SENTIMENT, "sentiment_score"),
        (train_topic_model, COMPLAINT_SCORES, "login"),
    ],
)
def test_training_excludes_holdout_and_invalid_rows(
    spark, tmp_path, train, schema, column
):
    train_rows = [
        review(str(i), "stuck again" if i % 2 else "all fine", EARLY_DATE)
        for i in range(20)
    ]
    holdout_rows = [
        review("x", "stuck"),
        review("x", "stuck"),
        review("x", "fine", EARLY_DATE),
        review("y"),
        review("z", "👍"),
    ]
    invalid_rows = [
        review(None),
        review("blank", " "),
        review("undated", date="2025-02-30T00:00:00"),
    ]
    reviews_df = create_df(spark, train_rows + holdout_rows + invalid_rows, REVIEWS)

    def train_and_predict(holdout_score):
        labels = [(str(i), i % 2) for i in range(20)] + [
            ("x", holdout_score),
            ("y", holdout_score),
        ]
        labels_df = create_df(
            spark,
            [
                scores(id, **{column: score})
                for id, score in [*labels, ("0", None), (None, 1)]
            ],
            schema,
        )
        return train(
            reviews_df,
            labels_df,
            model=tmp_path / str(holdout_score),
            held_out_from=HELD_OUT_FROM,
        ).predictions

    predictions_df = train_and_predict(0)
    assert_same_rows(predictions_df, train_and_predict(1))
    score_by_id = {
        row.id: row[-1]
        for row in predictions_df.collect()
        if row.asDict().get("label", column) == column
    }
    assert score_by_id.keys() == {"x", "y", "z"}
    assert score_by_id["x"] > score_by_id["z"] > score_by_id["y"]


@pytest.mark.parametrize(
    ("train", "schema", "column"),
    [
        (train_sentiment_model, SENTIMENT, "sentiment_score"),
        (train_topic_model, COMPLAINT_SCORES, "login"),
    ],
)
def test_rare_word_outside_top_50k_affects_predictions(
    spark, tmp_path, train, schema, column
):
    common_words = generate_synthetic_words(51_000)
    texts = [
        " ".join(common_words[start : start + 510]) for start in range(0, 51_000, 510)
    ] * 5 + ["zzzzz", "?"] * 4
    rows = [review(str(i), text, EARLY_DATE) for i, text in enumerate(texts)]
    labels_df = create_df(
        spark,
        [
            scores(row["id"], **{column: float(row["review"] == "zzzzz")})
            for row in rows
        ],
        schema,
    )
    reviews_df = create_df(
        spark, [*rows, review("rare", "zzzzz"), review("unseen", "yyyyy")], REVIEWS
    )
    predictions_df = train(
        reviews_df, labels_df, model=tmp_path, held_out_from=HELD_OUT_FROM
    ).predictions
    score_by_id = {
        row.id: row[-1]
        for row in predictions_df.collect()
        if row.asDict().get("label", column) == column
    }
    assert score_by_id["rare"] > score_by_id["unseen"] + 0.1


def test_scorer_accepts_learned_lexicon(spark, tmp_path):
    reviews_df = create_df(
        spark,
        [review("a", "rad", stars=5), review("b", "meh, not rad", stars=1)] * 5,
        REVIEWS,
    )
    scorer = LexiconScorer(learn_lexicon(reviews_df, output=tmp_path).rows())
    assert values(
        scorer(create_df(spark, [review("c", "so rad")], REVIEWS)), "sentiment_score"
    ) == [0.5]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_topic_coefficients_match_ridge_regression_on_joined_rows(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    join_sql = "reviews JOIN review_needs USING (market, id) JOIN review_complaints USING (market, id)"
    rows = (
        run_sql(
            folder, f"SELECT 1, {columns(NEEDS + COMPLAINTS)}, stars FROM {join_sql}"
        )
        .to_pandas()
        .dropna()
    )
    augmented_matrix = np.vstack([rows.to_numpy(float), np.eye(21)[1:20]])
    expected = np.linalg.lstsq(augmented_matrix[:, :-1], augmented_matrix[:, -1])[0]
    coefficients_df = star_drivers(spark, folder)
    coefficients = dict(values(coefficients_df, "term", "coefficient"))
    assert [
        coefficients[term] for term in ("intercept", *NEEDS, *COMPLAINTS)
    ] == pytest.approx(expected, abs=1e-9)
    assert values(coefficients_df, "row_count") == [len(rows)] * 20


def test_segments_are_compact_converged_and_independent_of_partitioning(
    spark, sample, tmp_path
):
    scores_df = Dataset(spark, sample).read("review_complaints")
    labels = list(COMPLAINTS)
    segments_df = segment_reviews(scores_df, output=tmp_path / "first")
    assert_same_rows(
        segment_reviews(scores_df.repartition(5), output=tmp_path / "second"),
        segments_df,
    )

    points = (
        scores_df.toPandas().groupby(["market", "id"], as_index=False).max().dropna()
    )
    rows = segments_df.toPandas().merge(points, how="outer", validate="one_to_one")
    centroids = rows.groupby("segment")[labels].mean()
    assert len(rows) == len(points) and list(centroids.index) == list(range(7))
    distances = np.linalg.norm(
        rows[labels].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert rows.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(rows)), rows.segment], abs=1e-10
    )
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.998
    assert (rows.distance**2).sum() < 0.4 * (
        (rows[labels] - rows[labels].mean()) ** 2
    ).to_numpy().sum()
    saved_centroids = (
        Table(spark, tmp_path / "first").read().toPandas().sort_values("segment")
    )
    assert saved_centroids[labels].to_numpy() == pytest.approx(centroids.to_numpy())
    assert list(saved_centroids["size"]) == list(rows.groupby("segment").size())


@pytest.mark.parametrize("different", [1, 3, 7, 8])
def test_segment_count_matches_distinct_points_up_to_limit(spark, tmp_path, different):
    score_values = [0.0] * 50 + [i / 10 for i in range(different)]
    rows = [
        scores(str(i), **dict.fromkeys(COMPLAINTS, score))
        for i, score in enumerate(score_values)
    ]
    segments_df = segment_reviews(
        create_df(spark, rows, COMPLAINT_SCORES), output=tmp_path
    )
    assert set(values(segments_df, "segment")) == set(range(min(different, 7)))


def test_single_outlier_in_large_dataset_gets_own_segment(spark, tmp_path):
    score_exprs = (
        f"IF(id = 0, 1, id % 6 / 20 + pmod(hash(id, '{name}'), 100) / 1e6) AS `{name}`"
        for name in COMPLAINTS
    )
    segment_reviews(
        spark.range(24_000).selectExpr("'gb' AS market", "id", *score_exprs),
        output=tmp_path,
    )
    assert values(Table(spark, tmp_path).read(), "size") == [1, 3_999, *[4_000] * 5]


def test_segmentation_raises_when_not_converged(spark, tmp_path):
    score_exprs = (
        f"pmod(hash(id, '{name}'), 1000) / 1000 AS `{name}`" for name in COMPLAINTS
    )
    with pytest.raises(ValueError, match="not settled"):
        segment_reviews(
            spark.range(3_000).selectExpr("'gb' AS market", "id", *score_exprs),
            output=tmp_path,
            max_steps=1,
        )


def test_discovers_theme_of_rare_short_words_in_large_vocabulary(spark):
    rng = np.random.default_rng(0)
    common_words = generate_synthetic_words(2_100)
    theme_words = ["地図", "店", "道"]
    rows = [
        review(None, ". ".join(words))
        for _ in range(15)
        for words in rng.permutation(common_words).reshape(-1, 6)
    ]
    rows += [
        review(None, ". ".join([*rng.permutation(theme_words), str(i)]))
        for i in range(12)
    ]
    themes_df = discover_themes(create_df(spark, rows, REVIEWS), leading_words=3)
    assert sorted(theme_words) in values(
        themes_df.groupBy("theme").agg(F.sort_array(F.collect_list("word")).alias("w")),
        "w",
    )


def test_recovers_synthetic_themes_and_ignores_boilerplate(spark):
    expected_themes = [
        ["login", "password", "account"],
        ["coffee", "muffin", "latte"],
        ["map", "branch", "hours"],
    ]
    rng = np.random.default_rng(0)
    rows = [review(None, None), review(None, "👍"), review(None, "Map. Branch. " * 500)]
    for i in range(600):
        parts = [
            *rng.choice(expected_themes[i % 3], 4),
            f"worked first time {i}" * (i % 2),
        ]
        rows.append(review(str(i), ". ".join(parts)))
    themes_df = discover_themes(
        create_df(spark, rows, REVIEWS), themes=3, leading_words=3
    )
    actual_themes = values(
        themes_df.groupBy("theme", "reviews").agg(F.sort_array(F.collect_list("word")))
    )
    assert sorted(words for _, _, words in actual_themes) == sorted(
        map(sorted, expected_themes)
    )
    assert [size for _, size, _ in actual_themes] == [201, 200, 200]


def test_recovers_most_known_topics_from_sample(spark, sample):
    top_words = set(values(discover_topics(spark, sample).where("place <= 4"), "word"))
    assert len(top_words & {*COMPLAINTS, "wallet", "loyalty", "customer", "money"}) >= 8
