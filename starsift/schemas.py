"""Declared schemas of the tables that the library reads and writes."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Primary key of a review. The id comes first because Spark sorts fastest on a high-cardinality leading column.
KEY_COLUMNS = ["id", "market"]

# Score columns of the two topic tables, in the order of the wide table.
NEEDS = (
    "payment_method",
    "add_credit",
    "wallet",
    "loyalty_points",
    "collect_points",
    "add_money",
    "customer_service",
    "app_upgrade",
    "load_money",
    "collect_stars",
    "app_update",
    "password_change",
    "password_reset",
)
COMPLAINTS = ("payment", "login", "order", "scan", "reward", "registration")

_STRING = StringType()


def _build_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def build_score_schema(columns: Iterable[str]) -> StructType:
    """Build a schema with the review key and the given score columns."""
    return StructType(
        _build_fields(
            market=_STRING, id=_STRING, **dict.fromkeys(columns, DoubleType())
        )
    )


# A raw review record from the API or the message feed.
RECORD = StructType(
    _build_fields(
        id=_STRING,
        title=_STRING,
        review=_STRING,
        original_title=_STRING,
        stars=DecimalType(3, 2),
        iso=_STRING,
        version=_STRING,
        date=_STRING,
        deleted=BooleanType(),
        has_response=BooleanType(),
        product=_STRING,
        product_id=LongType(),
        store=_STRING,
    )
)
REVIEW_FIELDS = tuple(name for name in RECORD.names if name not in KEY_COLUMNS)
TEXT_FIELDS = ("title", "review", "original_title")

REVIEWS = StructType(_build_fields(market=_STRING) + RECORD.fields)
MESSAGES = StructType(
    _build_fields(message_id=LongType(), published_at=TimestampType()) + REVIEWS.fields
)
PAGES = StructType(
    _build_fields(
        fetch_id=LongType(),
        page=IntegerType(),
        market=_STRING,
        product_id=LongType(),
        fetched_at=TimestampType(),
        status=IntegerType(),
        body=_STRING,
    )
)
# The fetch job adds the UTC date for data skipping, because Spark writes timestamps without statistics.
DATED_PAGES = StructType(PAGES.fields + _build_fields(fetch_day=DateType()))

SENTIMENT_MEASURES = ("sentiment_score", "sentiment_magnitude")
SENTIMENT = build_score_schema(SENTIMENT_MEASURES)
NEED_SCORES = build_score_schema(NEEDS)
COMPLAINT_SCORES = build_score_schema(COMPLAINTS)
LABEL_SCORES = StructType(
    _build_fields(
        market=_STRING,
        id=_STRING,
        label=_STRING,
        score=DoubleType(),
        topic_table=_STRING,
    )
)

WIDE_REVIEW_COLUMNS = ("review", "id", "date", "store", "title", "stars", "version")
WIDE = StructType(
    _build_fields(country=_STRING)
    + [RECORD[name] for name in WIDE_REVIEW_COLUMNS]
    + [SENTIMENT["sentiment_magnitude"], SENTIMENT["sentiment_score"]]
    + [StructField(name, DoubleType()) for name in NEEDS + COMPLAINTS]
)

MARKETS = StructType(
    _build_fields(
        market=_STRING,
        country=_STRING,
        country_merge=_STRING,
        country_short_replica=_STRING,
    )
)
PRODUCTS = StructType(_build_fields(market=_STRING, product_id=LongType()))
LEXICON = StructType(_build_fields(word=_STRING, weight=DoubleType()))
TOKEN_WEIGHTS = StructType(
    _build_fields(label=_STRING, token=_STRING, weight=DoubleType())
)

# Recorded responses from the review API (keyed by request) and the sentiment service (keyed by text).
API_REPLIES = StructType(
    PRODUCTS.fields
    + _build_fields(start_day=_STRING)
    + [PAGES["page"], PAGES["status"], PAGES["body"]]
)
SENTIMENT_REPLIES = StructType(
    _build_fields(text=_STRING) + [PAGES["status"], PAGES["body"]]
)

TABLES = {
    "reviews": REVIEWS,
    "review_pages": PAGES,
    "review_messages": MESSAGES,
    "review_sentiment": SENTIMENT,
    "review_needs": NEED_SCORES,
    "review_complaints": COMPLAINT_SCORES,
    "staging_sentiment": SENTIMENT,
    "staging_topics": LABEL_SCORES,
    "markets": MARKETS,
    "tracked_products": PRODUCTS,
    "sentiment_lexicon": LEXICON,
    "topic_model": TOKEN_WEIGHTS,
    "api_replies": API_REPLIES,
    "sentiment_replies": SENTIMENT_REPLIES,
}
