import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starsift.operators.paging import faults, summarize_fetches
from starsift.schemas import PAGES
from starsift.sources.pages import explode_pages, extract_page_records, parse_pages
from tests.support import create_df, page, make_record, values

# The malformed response bodies are synthetic.
EXPECTED_STATE_BY_BODY = {
    ' {"reviews":\n[{"id": "a"}]}\n': "ok",
    '{"reviews": [null]}': "ok",
    '{"reviews": []}': "empty",
    '{"reviews": null}': "empty",
    '{"corrupt": "x", "complete": false}': "empty",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    '[{"reviews": [{}]}]': "malformed",
    '{"reviews": ""}': "malformed",
    '{"reviews": {}}': "malformed",
    '{"reviews": [{}]': "malformed",
    '{"reviews": [{},]}': "malformed",
    '{"reviews": [{}]}]}': "malformed",
    '{"reviews":[{"id":"x"}]}],"complete":true} <html>': "malformed",
    '{"reviews":[{"id":"x"}]}],"seal":0}': "malformed",
    '{"reviews": [{"id": "a", "id": "b"}]}': "ok",
    '{"reviews": [{}]}, {}': "malformed",
    '{"reviews": [{"stars": NaN}]}': "malformed",
    "{'reviews': [{}]}": "malformed",
}


def test_page_body_must_be_single_valid_json_object(spark):
    pages_df = create_df(
        spark, [page(1, 1, body=body) for body in EXPECTED_STATE_BY_BODY], PAGES
    )
    assert (
        dict(values(parse_pages(pages_df), "body", "state")) == EXPECTED_STATE_BY_BODY
    )


def test_failed_response_yields_no_records_despite_valid_json(spark):
    pages_df = create_df(
        spark,
        [page(1, 1, [make_record("a")], status=status) for status in (None, 500)],
        PAGES,
    )
    assert values(parse_pages(pages_df), "state") == ["failed", "failed"]
    assert extract_page_records(pages_df).count() == 0


def test_failed_cast_nulls_only_affected_field(spark):
    records = [
        make_record("a", "é\n", stars=4, product=280834643222, device={"id": "other"}),
        make_record("b", '{"a":1}', stars="n/a", product_id=1.5),
        make_record("c", {"a": 1}, stars="10.00", product=["x"], product_id="7"),
        12,
    ]
    records_df = extract_page_records(create_df(spark, [page(1, 1, records)], PAGES))
    assert values(
        records_df, "pos", "id", "review", "stars", "product", "product_id"
    ) == [
        (0, "a", "é\n", Decimal(4), "280834643222", 1),
        (1, "b", '{"a":1}', None, None, None),
        (2, "c", None, None, None, 7),
        (3, None, None, None, None, None),
    ]


def test_values_are_cast_according_to_json_type(spark):
    records = [
        make_record(
            "a", deleted="yes", has_response=1, product=12000000000.0, stars="4d"
        ),
        make_record("b", deleted=True, has_response=False, product=1e21, stars=True),
        '{"id": "inside a string"}',
    ]
    pages_df = create_df(spark, [page(1, 1, records[:2]), page(2, 1, records)], PAGES)
    actual = values(
        extract_page_records(pages_df),
        "fetch_id",
        "pos",
        "id",
        "deleted",
        "has_response",
        "product",
        "stars",
    )
    expected = [
        ("a", None, None, "12000000000", None),
        ("b", True, False, "1" + "0" * 21, None),
    ]
    assert [row[2:] for row in actual] == [*expected, *expected, (None,) * 5]
    assert values(
        faults(explode_pages(parse_pages(pages_df))).filter("fetch_id = 2"),
        "pos",
        "reason",
    ) == [
        (0, "invalid_stars"),
        (1, "invalid_stars"),
        (2, "invalid_date"),
        (2, "invalid_stars"),
        (2, "null_id"),
    ]


@pytest.mark.parametrize("block_pages", [1, 3, 65_536])
def test_blockwise_fetch_summary_matches_sequential_scan(spark, block_pages):
    rng = random.Random(0)
    kwargs_by_state = {
        "ok": {"records": [{}, {}]},
        "empty": {},
        "failed": {"status": 500},
    }
    fetches = [
        {
            page_num: rng.choice(["ok"] * 20 + list(kwargs_by_state))
            for page_num in range(-1, 10)
            if rng.random() < 0.9
        }
        for _ in range(80)
    ]
    expected = []
    for fetch_id, states in enumerate(fetches):
        stop_page = next(
            page_num for page_num in range(1, 11) if states.get(page_num) != "ok"
        )
        pages_skipped = sum(page_num > stop_page for page_num in states)
        expected.append(
            (
                fetch_id,
                "gb",
                1,
                stop_page - 1,
                2 * (stop_page - 1),
                states.get(stop_page, "missing"),
                pages_skipped,
            )
        )

    pages = [
        page(id, page_num, **kwargs_by_state[state])
        for id, states in enumerate(fetches)
        for page_num, state in states.items()
    ]
    parsed_df = parse_pages(create_df(spark, pages + pages[::3], PAGES)).withColumn(
        "record_count", F.array_size("records")
    )
    assert values(summarize_fetches(parsed_df, block_pages)) == expected
