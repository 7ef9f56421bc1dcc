import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from starsift.operators.topics import select_best_topic
from starsift.schemas import COMPLAINTS, LEXICON, REVIEWS, TOKEN_WEIGHTS
from starsift.scoring.entailment import EntailmentModel
from starsift.scoring.inference import apply_model
from starsift.scoring.lexicon import LexiconScorer
from starsift.scoring.linear import LinearSentimentScorer, LinearTopicScorer
from starsift.scoring.overlap import score_word_overlap
from starsift.scoring.service import ServiceScorer
from starsift.sources.dataset import Dataset
from tests.support import assert_same_rows, create_df, review, values

LENGTH_SCHEMA = StructType([StructField("length", LongType())])


def texts(spark, *review_texts):
    rows = [review(f"{i:03d}", text) for i, text in enumerate(review_texts)]
    return create_df(spark, rows, REVIEWS).select("id", "review").coalesce(1)


def collect_sorted_by_id(scored_df, *columns):
    return [row[1:] for row in values(scored_df, "id", *columns)]


def test_lexicon_scorer_scores_each_sentence_separately(spark):
    weights = {"great": 1.0, "good": 0.5, "slow": -0.5, "broken": -1.0}
    scorer = LexiconScorer(
        create_df(
            spark,
            [{"word": word, "weight": weight} for word, weight in weights.items()],
            LEXICON,
        )
    )
    reviews_df = texts(
        spark,
        "GREAT idea. Slow and broken.",
        "Not, good",
        "Never. Good",
        "good good slow",
        "hm",
        " ",
    )
    assert collect_sorted_by_id(
        scorer(reviews_df), "sentiment_score", "sentiment_magnitude", "error"
    ) == [
        (0.125, 1.75, None),
        (-0.5, 0.5, None),
        (0.5, 0.5, None),
        (0.166666667, 0.166666667, None),
        (0.0, 0.0, None),
        (None, None, "blank_text"),
    ]


def test_vocabularies_too_large_to_inline_produce_same_scores(spark, awkward):
    reviews_df, lexicon_df, model_df = Dataset(spark, awkward).tables(
        "reviews", "sentiment_lexicon", "topic_model"
    )
    login_weights_df = model_df.filter("label = 'login'")
    assert_same_rows(
        LexiconScorer(lexicon_df, max_inline_words=2)(reviews_df),
        LexiconScorer(lexicon_df)(reviews_df),
    )
    assert_same_rows(
        LinearSentimentScorer(login_weights_df, max_inline_words=2)(reviews_df),
        LinearSentimentScorer(login_weights_df)(reviews_df),
    )
    join_scorer = LinearTopicScorer(model_df, max_inline_words=2)
    assert_same_rows(
        join_scorer(reviews_df, COMPLAINTS),
        LinearTopicScorer(model_df)(reviews_df, COMPLAINTS),
    )


def test_overlap_counts_distinct_whole_words_and_breaks_ties_by_topic_order(spark):
    topics = ["gift card", "Card, card & scan", "404"]
    scored_df = score_word_overlap(texts(spark, "card CARD gifts", "nothing"), topics)
    assert collect_sorted_by_id(scored_df, "scores") == [
        ([0.5, 0.5, 0.0],),
        ([0.0, 0.0, 0.0],),
    ]
    assert collect_sorted_by_id(
        select_best_topic(scored_df, topics), "label", "probability"
    ) == [
        ("gift card", pytest.approx(1 / (2 + math.exp(-0.5)))),
        (None, pytest.approx(1 / 3)),
    ]


def test_linear_scorer_rejects_text_exceeding_max_tokens(spark):
    weights = [
        {"label": "Log-In", "token": token, "weight": weight}
        for token, weight in (("stuck", 3), ("<bias>", -3))
    ]
    scorer = LinearTopicScorer(create_df(spark, weights, TOKEN_WEIGHTS), max_tokens=2)
    assert collect_sorted_by_id(
        scorer(texts(spark, "stuck stuck", "?", "a b c"), ["log in"]), "scores", "error"
    ) == [
        ([0.5], None),
        ([pytest.approx(1 / (1 + math.exp(3)))], None),
        (None, "too_long"),
    ]


def test_apply_model_loads_once_per_task_and_deduplicates_texts(spark):
    load_count = spark.sparkContext.accumulator(0)
    text_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)

        def predict(batch):
            text_count.add(len(batch))
            return [(len(text),) for text in batch]

        return predict

    scored_df = apply_model(
        texts(spark, "a", "bb", "a", "ccc", None),
        load_model,
        LENGTH_SCHEMA,
        batch_size=2,
    )
    assert values(scored_df.filter("error IS NULL"), "length") == [1, 1, 2, 3]
    assert (load_count.value, text_count.value) == (1, 3)


def test_inference_error_rejects_only_failing_text(spark):
    def predict(batch):
        return [(int(text),) for text in batch]

    results = collect_sorted_by_id(
        apply_model(
            texts(spark, "1", "2", "x", "4", "5"), lambda: predict, LENGTH_SCHEMA
        ),
        "length",
        "error",
    )
    assert [length for length, _ in results] == [1, 2, None, 4, 5]
    assert results[2][1].startswith("ValueError")


def test_model_load_error_fails_job(spark):
    def load_model():
        raise OSError("no weights")

    with pytest.raises(Exception, match="no weights"):
        apply_model(texts(spark, "a"), load_model, LENGTH_SCHEMA).collect()


def test_service_scorer_retries_and_validates_responses(spark):
    def connect():
        remaining_failures = {"flaky": 2, "down": 99}

        def analyse(text):
            if remaining_failures.get(text):
                remaining_failures[text] -= 1
                raise TimeoutError("no reply")
            return {"wild": (7, 1), "nan": (math.nan, 1)}.get(text, (0.5, 1))

        return analyse

    scored_df = ServiceScorer(connect, tasks=2, pause_seconds=0)(
        texts(spark, "flaky", "down", "wild", "nan")
    )
    results = [
        (score, error and error.split(":")[0])
        for score, error in collect_sorted_by_id(scored_df, "sentiment_score", "error")
    ]
    assert results == [
        (0.5, None),
        (None, "TimeoutError"),
        (None, "ValueError"),
        (None, "ValueError"),
    ]


def make_analyser_skipping_short_texts():
    def analyse(text):
        if len(text) < 3:
            raise TimeoutError("no reply")
        return 0, 0

    return lambda: analyse


def test_service_scorer_sends_every_text_despite_earlier_timeouts(spark):
    scorer = ServiceScorer(
        make_analyser_skipping_short_texts(), calls_per_task=1, pause_seconds=0
    )
    errors = values(scorer(texts(spark, *map(str, range(1000)))), "error")
    assert errors == [None] * 900 + ["TimeoutError: no reply"] * 100


def test_sustained_service_outage_fails_job(spark):
    scorer = ServiceScorer(
        make_analyser_skipping_short_texts(),
        calls_per_task=2,
        pause_seconds=0.01,
        outage_seconds=0.1,
    )
    with pytest.raises(Exception, match="has not replied"):
        scorer(texts(spark, *map(str, range(100)))).collect()


class FakeOnnxSession:
    """Fake ONNX session that predicts entailment when the last word of the hypothesis appears in the premise."""

    def __init__(self):
        self.pairs = []

    def get_inputs(self):
        return [
            SimpleNamespace(name=name)
            for name in ("input_ids", "attention_mask", "token_type_ids")
        ]

    def run(self, _, inputs):
        rows = zip(
            inputs["input_ids"],
            inputs["token_type_ids"],
            inputs["attention_mask"] == 1,
            strict=True,
        )
        pairs = [
            (token_ids[mask].tolist(), type_ids[mask].tolist())
            for token_ids, type_ids, mask in rows
        ]
        self.pairs += pairs
        return [
            np.array(
                [
                    [2.0 if token_ids.count(token_ids[-2]) > 1 else -2.0, 9.0, 0.0]
                    for token_ids, _ in pairs
                ]
            )
        ]


@pytest.fixture(params=[processors.BertProcessing, processors.RobertaProcessing])
def tokenizer(request):
    vocabulary = ["<pad>", "<s>", "</s>", "<unk>", "login", "scan"]
    word_tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(vocabulary)},
            unk_token="<unk>",
        )
    )
    word_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    word_tokenizer.post_processor = request.param(("</s>", 2), ("<s>", 1))
    return word_tokenizer


def entailment_model(session, tokenizer):
    config = {"id2label": {"0": "ENTAILMENT", "1": "NEUTRAL", "2": "CONTRADICTION"}}
    return EntailmentModel(
        session,
        tokenizer,
        config,
        ["on login", "scan"],
        max_tokens=16,
        tokens_per_call=40,
    )


def test_entailment_pair_encoding_matches_tokenizer(tokenizer):
    session = FakeOnnxSession()
    reviews = ["login is stuck", "scan"]
    entailment_model(session, tokenizer)(reviews)
    expected_pairs = [
        tokenizer.encode(text, hypothesis)
        for text in reviews
        for hypothesis in ("on login", "scan")
    ]
    assert sorted(session.pairs) == sorted(
        (pair.ids, pair.type_ids) for pair in expected_pairs
    )


def test_topic_is_detected_at_any_position_in_long_review(tokenizer):
    session = FakeOnnxSession()
    reviews = [
        "x " * words_before + "scan" + " x" * words_after
        for words_before in range(40)
        for words_after in (0, 1, 25)
    ]
    low_score = 1 / (1 + math.exp(2))
    high_score = 1 / (1 + math.exp(-2))
    assert entailment_model(session, tokenizer)(reviews) == [
        (pytest.approx([low_score, high_score]),)
    ] * len(reviews)
    assert max(len(token_ids) for token_ids, _ in session.pairs) == 16
