import datetime
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.functions.dates import (
    iso_year,
    parse_day,
    review_day,
    review_epoch_seconds,
)
from starsift.functions.labels import normalize_label, topic_columns
from starsift.functions.privacy import (
    REDACTION_RULES,
    RedactionRule,
    match_counts,
    redact,
)
from starsift.functions.text import is_blank, sentences, tokens, tokenize_string
from starsift.schemas import REVIEWS
from tests.support import create_df


def evaluate_expression(spark, expression, texts, column="review"):
    return [
        row[0]
        for row in create_df(spark, ({column: text} for text in texts), REVIEWS)
        .select(expression)
        .collect()
    ]


def test_review_day_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "2023-02-29T00:00:00",
        "2024-01-01",
        "2024-01-01 10:00:00",
        "2024-01-01T10:00:00Z",
        "",
        None,
    ]
    invalid += [
        "2024-01-01T24:00:00",
        "2024-01-01T10:00:00\n",
        "0000-01-01T00:00:00",
        "２０２４-01-01T00:00:00",
    ]
    days = evaluate_expression(
        spark, review_day(), ["2024-02-29T23:59:59", *invalid], "date"
    )
    assert days == [datetime.date(2024, 2, 29)] + [None] * len(invalid)


def test_timestamp_string_is_parsed_as_utc(spark):
    texts = ["1970-01-02T00:00:01", "1970-01-02"]
    assert evaluate_expression(spark, review_epoch_seconds(), texts, "date") == [
        86_401,
        None,
    ]


def test_iso_year_uses_iso_week_boundaries(spark):
    texts = ["2024-12-29T00:00:00", "2024-12-30T00:00:00", "2021-01-03T00:00:00"]
    assert evaluate_expression(spark, iso_year(review_day()), texts, "date") == [
        2024,
        2025,
        2020,
    ]


@pytest.mark.parametrize(
    "day", ["20250112", "2025-1-12", "2025-02-30", "2025-W02-7", "", 20250112]
)
def test_parse_day_rejects_malformed_input(day):
    with pytest.raises(ValueError):
        parse_day(day)


def test_is_blank_recognizes_only_ascii_whitespace(spark):
    texts = [None, "", " \t\r\n\v\f", "\N{NO-BREAK SPACE}", "."]
    assert evaluate_expression(spark, is_blank(F.col("review")), texts) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_tokens_are_unicode_letter_sequences(spark):
    text = "GR8 app_x, Très BON! не 注文"
    expected = ["gr", "app", "x", "très", "bon", "не", "注文"]
    assert evaluate_expression(spark, tokens(F.col("review")), [text]) == [expected]
    assert tokenize_string(text) == expected


def test_sentences_split_on_terminal_punctuation_and_line_feeds(spark):
    assert evaluate_expression(
        spark, sentences(F.col("review")), ["a, b\rc.d!?e\nf"]
    ) == [[["a", "b", "c"], ["d"], ["e"], ["f"]]]


def test_label_normalization_matches_between_spark_and_python(spark):
    labels = [" Add--Money ", "APP crash 2", "café_x"]
    assert topic_columns(labels) == ["add_money", "app_crash_2", "caf_x"]
    assert evaluate_expression(
        spark, normalize_label(F.col("review")), labels
    ) == topic_columns(labels)


@pytest.mark.parametrize(
    "topics", [[], "login", ["add money", "Add-Money"], ["ID"], ["market"], ["???"]]
)
def test_topic_columns_rejects_invalid_topics(topics):
    with pytest.raises(ValueError):
        topic_columns(topics)


def test_each_pii_type_is_redacted_and_counted(spark):
    # The email address and numbers are dummy values.
    text = "Mail é.b@example.com, +1 (555) 010-0199, 4000-0000-0000-0002 or 192.0.2.1 and 192.0.2.2"
    redacted = "Mail [EMAIL], [PHONE], [CARD] or [IP] and [IP]"
    assert evaluate_expression(
        spark, redact(F.col("review")), [text, "v6.10", None]
    ) == [redacted, "v6.10", None]
    assert evaluate_expression(spark, match_counts(F.col("review")), [text, None]) == [
        [1, 1, 1, 2],
        [0, 0, 0, 0],
    ]


def test_redact_accepts_custom_rules(spark):
    assert evaluate_expression(
        spark, redact(F.col("review"), [RedactionRule("NICK", r"#\w+")]), ["I am #sam"]
    ) == ["I am [NICK]"]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "𝐀", "@", "x@y.zz", ".", "1", "1234", "+", " "])
        ),
        min_size=40,
    )
)
def test_redaction_rule_optimizations_preserve_results(spark, fragment_lists):
    unoptimized_rules = [
        RedactionRule(rule.kind, rule.pattern) for rule in REDACTION_RULES
    ]
    results_match = redact(F.col("review")) == redact(
        F.col("review"), unoptimized_rules
    )
    assert all(
        evaluate_expression(
            spark, results_match, ["".join(fragments) for fragments in fragment_lists]
        )
    )


def test_redaction_scans_long_letter_sequence_in_linear_time(spark):
    start_time = time.monotonic()
    assert evaluate_expression(
        spark, F.length(redact(F.col("review"))), ["語" * 300_000 + " @"]
    ) == [300_002]
    assert time.monotonic() - start_time < 30
