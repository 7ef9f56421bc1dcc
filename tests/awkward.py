"""Small edge-case tables: low-cardinality keys with many duplicates, ties, nulls and malformed values.

All texts, addresses, numbers and malformed page bodies here are synthetic.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from starsift.schemas import COMPLAINTS, NEEDS, TABLES
from tests.support import create_arrow_table, timestamp_at, review

MARKETS = ("gb", "gb", "gb", "de", "ch", "be")
IDS = (None, "", "hot", "hot", "hot", "A", "a", "é", *(f"r{i}" for i in range(14)))
VALID_DATES = (
    "2023-12-31T23:59:59",
    "2024-01-01T00:00:00",
    "2024-01-17T08:00:00",
    "2024-02-29T12:00:00",
    "2024-12-02T00:00:00",
    "2024-12-29T23:59:59",
    "2024-12-30T00:00:00",
    "2025-01-05T23:59:59",
    "2025-01-10T23:59:59",
    "2025-01-11T00:00:00",
    "2025-01-12T10:00:00",
)
LATER_DATES = ("2025-01-13T09:00:00", "2025-01-15T00:00:00", "2025-01-18T00:00:00")
INVALID_DATES = (
    None,
    "",
    "2024-02-30T00:00:00",
    "2024-12-30",
    "2024-12-30 10:00:00",
    "2024-12-30T10:00:00Z",
    "2024-12-30T24:00:00",
    "2024-12-30T10:00:60",
    "2024-12-30T10:00:00\n",
    "2024-1-5T1:00:00",
)
TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "\N{NO-BREAK SPACE}",
    "...",
    "👍",
    "Not good. Never bad! no, GOOD",
    "not not good",
    "Not\ngood",
    "good good bad; login payment. The ORDER is slow? scan scan",
    "Reordering: no",
    "Payment method and wallet, add money, app crash, gift-card",
    "customer service is großartig, the reward is not slow",
    "fácil or fa\N{COMBINING ACUTE ACCENT}cil registration",
    "注文の画面が少し遅いです。",
    "write login@example.com, a@example.org.b@example.net or +44 (555) 010-0199",
    "card 4000 0000 0000 0002 4000000000000002 from 192.0.2.1.2.3.4.5",
    "good4bad app_update",
    "slow login " * 512,
    "slow login " * 512 + "reward",
)
MALFORMED_BODIES = (
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"reviews": null}',
    '{"reviews": []}',
    '{"reviews": "none"}',
    '{"reviews": {"id": "r1"}}',
    '[{"reviews": [{"id": "r1"}]}]',
    '{"reviews": [{"id": "r1"}]} trailing',
    '{"reviews": [{"id": "r1"}, {"id": "r',
    '{"reviews": [7, null, [], {"id": "r2", "title": {"a": 1}, "review": "[fine]", "product_id": "x"}]}',
    "<html></html>",
)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def build_static_tables() -> dict[str, list[dict]]:
    countries = {"gb": "uk", "de": "germany", "ch": "la suisse/schweiz", "nz": "007"}
    lexicon = {
        "good": 0.5,
        "bad": -0.75,
        "slow": -0.3,
        "großartig": 1.0,
        "fácil": 0.5,
        "no": -0.1,
        "app": 0.0,
    }
    return {
        "markets": [
            {
                "market": market,
                "country": name.title(),
                "country_merge": name,
                "country_short_replica": market,
            }
            for market, name in countries.items()
        ],
        "tracked_products": [
            {"market": market, "product_id": product_id}
            for market in countries
            for product_id in (1, 2, 9)
        ],
        "sentiment_lexicon": [
            {"word": word, "weight": weight} for word, weight in lexicon.items()
        ],
        "topic_model": [
            {"label": label, "token": token, "weight": weight}
            for label in COMPLAINTS[:-1]
            for token, weight in ((label, 3.0), ("slow", 0.4), ("<bias>", -1.5))
        ],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(rows, len(rows))

    def generate_review(is_incoming: bool = False) -> dict:
        return review(
            choice(IDS + ("new1", "new2", "new3") * is_incoming),
            choice(TEXTS),
            choice(VALID_DATES * 3 + INVALID_DATES + LATER_DATES * 4 * is_incoming),
            market=choice(MARKETS + ("nz",) * is_incoming),
            title=choice((None, "", "Title", "call +1 555 010 0100")),
            original_title=choice((None, "Titel")),
            stars=choice(
                (None, "0.5", "1", "1", "1", "2", "2.01", "3.5", "4", "5", "9.99")
            ),
            iso=choice((None, "GB")),
            version=choice(
                (
                    None,
                    "",
                    "6.1",
                    "6.10",
                    "6.9.2",
                    "06.01",
                    "v6",
                    "6.1\n",
                    "6.1.2.3",
                    "1234567890.1",
                )
            ),
            deleted=choice((None, False, False, True)),
            has_response=choice((None, False, False, True)),
            product=choice((None, "1", "Café")),
            product_id=choice((None, 1, 1, 2, 3)),
            store=choice((None, "store_a", "store_b")),
        )

    def generate_score_rows(count: int, **column_values: tuple) -> list[dict]:
        keys = (
            {"market": choice(MARKETS), "id": choice((*IDS, "new1", "orphan"))}
            for _ in range(count)
        )
        return with_duplicates(
            [
                key | {name: choice(values) for name, values in column_values.items()}
                for key in keys
            ]
        )

    def generate_api_record() -> dict:
        fields = generate_review(is_incoming=True) | {
            "stars": choice((None, "4.00", 4, 2.5, "n/a", "10.00", 0, "5.001"))
        }
        return {
            name: value for name, value in fields.items() if rng.random() < 0.95
        } | {"device": {"id": "d1"}}

    def generate_fetch_pages(fetch_id: int) -> list[dict]:
        fetch = {
            "fetch_id": fetch_id,
            "market": choice((*MARKETS, "nz")),
            "product_id": choice((1, 1, 2, 3, 9)),
        }
        start_minute = choice((0, 1439, 1440, 3000, 9000))
        return [
            fetch
            | {
                "page": page_number,
                "fetched_at": timestamp_at(start_minute + choice((0, 0, 1, 2000))),
                "status": choice((200,) * 15 + (500, None)),
                "body": (
                    choice(MALFORMED_BODIES)
                    if rng.random() < 0.25
                    else generate_page_body()
                ),
            }
            for page_number in range(choice((0, 1, 1, 1, 1, 2)), choice((3, 4, 6)))
            if rng.random() < 0.93
        ]

    def generate_page_body() -> str:
        body = {"reviews": [generate_api_record() for _ in range(choice((1, 2, 5)))]}
        return json.dumps(
            body, indent=choice((None, 1)), ensure_ascii=choice((True, False))
        )

    def generate_api_responses(fetch_id: int) -> list[dict]:
        request = {
            "market": ("gb", "de", "ch", "nz")[fetch_id % 4],
            "product_id": fetch_id // 4 % 2 + 1,
        }
        start_day = ("none", "2025-01-11", "2025-01-18")[fetch_id // 8]
        return [
            response | request | {"start_day": start_day}
            for response in generate_fetch_pages(fetch_id)
        ]

    def generate_sentiment_response(text: str | None) -> dict:
        body = json.dumps(
            {
                "sentiment": {
                    "magnitude": choice((0, 1.4)),
                    "score": choice((1, -0.7, -0.7, 0.1, None)),
                }
            }
        )
        return {
            "text": text,
            "status": choice((200,) * 8 + (500, None)),
            "body": choice((body,) * 8 + (body[:-1], "{}")),
        }

    def generate_message(message_id: int) -> dict:
        minutes = 30 * rng.randrange(24) + choice((0, 0, 0.00001))
        return {
            "message_id": message_id,
            "published_at": timestamp_at(minutes),
            **generate_review(is_incoming=True),
        }

    messages = [generate_message(message_id) for message_id in range(200)]
    resent_messages = [
        row | {"message_id": 1000 + row["message_id"]} for row in messages[:50]
    ]
    sentiment_values = {
        "sentiment_score": (None, -1.0, -0.25, 0.0, 0.25, 0.7),
        "sentiment_magnitude": (None, 0.0, 1.0, 2.5),
    }
    topic_scores = (
        None,
        0.0,
        0.0,
        0.5,
        1.0,
        *(round(0.5 * rng.random(), 4) for _ in range(30)),
    )
    invalid_labels = (None, "ID", "Market", "???")
    labels = (
        *invalid_labels,
        "login",
        " LOGIN ",
        "App-Crash",
        "order",
        "add money",
        "Add__Money",
        "wallet",
    )
    return build_static_tables() | {
        "reviews": with_duplicates(
            [generate_review() for _ in range(160)]
            + [review("r1", date="unknown", market="ch")]
        ),
        "review_messages": with_duplicates(messages + resent_messages),
        "review_pages": with_duplicates(
            [row for fetch_id in range(60) for row in generate_fetch_pages(fetch_id)]
        ),
        "review_sentiment": generate_score_rows(90, **sentiment_values),
        "review_needs": generate_score_rows(120, **dict.fromkeys(NEEDS, topic_scores)),
        "review_complaints": generate_score_rows(
            120, **dict.fromkeys(COMPLAINTS, topic_scores)
        ),
        "staging_sentiment": generate_score_rows(50, **sentiment_values),
        "staging_topics": generate_score_rows(
            200,
            label=labels,
            score=topic_scores[:6],
            topic_table=("needs", "complaints"),
        ),
        "api_replies": with_duplicates(
            [row for fetch_id in range(24) for row in generate_api_responses(fetch_id)]
        ),
        "sentiment_replies": with_duplicates(
            [
                generate_sentiment_response(text)
                for text in (*TEXTS[:-2], "not NOT good")
            ]
        ),
    }
