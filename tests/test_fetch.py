import datetime
import io
import json
import urllib.error
import urllib.request
import urllib.response

import pytest

from starsift.jobs.fetch import fetch_pages
from starsift.jobs.ingest import ingest_reviews
from starsift.reports.fetches import compute_fetch_metrics
from starsift.schemas import PRODUCTS, REVIEWS
from starsift.sources.api import HttpPageClient
from tests.support import create_df, append_parquet_file, review, values


def test_pagination_stops_at_first_empty_or_failed_page_and_output_can_be_ingested(
    spark, tmp_path
):
    def create_client():
        def get_page(market, product_id, page, start):
            if (product_id, page) == (2, 3):
                return 500, None
            if product_id == 3:
                raise TimeoutError
            record = {
                "id": f"{product_id}-{page}",
                "title": str(start),
                "date": "2025-01-12T00:00:00",
            }
            return 200, json.dumps(
                {"reviews": [record] if page <= {1: 9, 2: 5, 4: 2}[product_id] else []}
            )

        return get_page

    products = [
        {"market": "nz" if product == 4 else "gb", "product_id": product}
        for product in (1, 2, 3, 4, 4)
    ]
    params = {
        "pages": tmp_path / "pages",
        "reviews": append_parquet_file(
            tmp_path / "reviews", [review("stored")], REVIEWS
        ),
        "products": create_df(spark, products, PRODUCTS),
        "today": "2025-01-13",
    }
    pages_df = fetch_pages(
        spark, **params, connect=create_client, connections=3, wave_pages=4
    ).rows()
    assert values(
        compute_fetch_metrics(pages_df),
        "product_id",
        "pages_read",
        "stop_reason",
        "pages_skipped",
    ) == [
        (1, 9, "empty", 0),
        (2, 2, "failed", 0),
        (3, 0, "failed", 0),
        (4, 2, "empty", 0),
    ]
    assert pages_df.count() == 10 + 3 + 1 + 3
    counts_df = (
        ingest_reviews(spark, **params, fetched_since="2025-01-13")
        .rows()
        .groupBy("market", "title")
        .count()
    )
    assert values(counts_df) == [
        ("gb", None, 1),
        ("gb", "2025-01-09", 11),
        ("nz", "None", 2),
    ]


@pytest.mark.parametrize(("look_ahead", "requested"), [(0, 17), (3, 20)])
def test_pagination_respects_look_ahead_and_timestamps_each_response(
    spark, tmp_path, look_ahead, requested
):
    def get_page(market, product_id, page, start):
        (tmp_path / f"request-{page}").touch()
        return 429 if page == 17 else 200, '{"reviews": [{}]}'

    products = create_df(spark, [{"market": "gb", "product_id": 1}], PRODUCTS)
    params = {
        "pages": tmp_path / "pages",
        "reviews": tmp_path / "reviews",
        "products": products,
        "today": "2025-01-13",
    }
    result = fetch_pages(
        spark, **params, connect=lambda: get_page, look_ahead=look_ahead
    )
    fetch_times = values(result.rows(), "page", "fetched_at")
    assert len(list(tmp_path.glob("request-*"))) == len(fetch_times) == requested
    assert fetch_times[0][1] < fetch_times[8][1] < fetch_times[16][1]


def test_http_client_builds_request_and_retries_transient_errors(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if len(requests) == 1:
            raise ConnectionResetError
        if len(requests) == 2:
            raise urllib.error.HTTPError(
                request.full_url, 429, "slow down", {}, io.BytesIO()
            )
        return urllib.response.addinfourl(io.BytesIO(b"{}"), {}, request.full_url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and token are dummy values.
    client = HttpPageClient(
        "https://api.invalid/{market}/reviews",
        {"Authorization": "Bearer made-up"},
        pause_seconds=0,
    )
    assert client("gb", 7, 2, datetime.date(2025, 1, 9)) == (200, "{}")
    assert (
        requests[-1].full_url
        == "https://api.invalid/gb/reviews?products=7&page=2&start=2025-01-09"
    )
    assert requests[-1].get_header("Authorization") == "Bearer made-up"
    assert "made-up" not in repr(client)
