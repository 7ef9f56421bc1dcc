"""Fetch pages from a paginated review API on the executors."""

import datetime
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schemas import PAGES
from starsift.session import register_pickle_by_value

# A client takes a market, a product id, a page number and an optional start date, and returns (status, body).
PageClient = Callable[[str, int, int, datetime.date | None], tuple[int, str | None]]

_RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
_RESPONSES_PER_BATCH = 100


@dataclass(frozen=True)
class HttpPageClient:
    """A client for ``GET <url>?products=...&page=...&start=...``. The URL may contain a ``{market}`` placeholder.

    Rate limiting, server errors and connection failures are retried with exponential backoff.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60
    attempts: int = 3
    pause_seconds: float = 1

    def __call__(
        self, market: str, product_id: int, page: int, start: datetime.date | None
    ) -> tuple[int, str]:
        query_params = {
            "products": product_id,
            "page": page,
            **({"start": start.isoformat()} if start else {}),
        }
        base_url = self.url.replace("{market}", urllib.parse.quote(market, safe=""))
        url = (
            base_url
            + ("&" if "?" in base_url else "?")
            + urllib.parse.urlencode(query_params)
        )
        for attempt in range(self.attempts - 1):
            try:
                status, body = self._get(url)
                if status not in _RETRYABLE_STATUSES:
                    return status, body
            except OSError:
                pass
            time.sleep(self.pause_seconds * 2**attempt)
        return self._get(url)

    def _get(self, url: str) -> tuple[int, str]:
        request = urllib.request.Request(url)
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")


def request_pages(
    fetches_df: DataFrame,
    client_factory: Callable[[], PageClient],
    pages: range,
    look_ahead: int,
) -> DataFrame:
    """Fetch ``pages`` for each row's market, product and start day, stopping once a page has no reviews.

    Each response becomes a row with ``page``, ``fetched_at``, ``status``, ``body`` and ``has_reviews``.
    ``client_factory`` is called once per task, and the client must be thread-safe if ``look_ahead`` is positive.
    A request that raises is recorded with a null status and the error as its body.
    """
    register_pickle_by_value()
    response_fields = [PAGES[name] for name in ("page", "fetched_at", "status", "body")]
    schema = (
        StructType([*fetches_df.schema, *response_fields])
        .add("has_reviews", "boolean")
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def paginate(
        client: PageClient, pool: ThreadPoolExecutor, fetch: dict
    ) -> Iterator[dict]:
        for page_batch in batched(pages, look_ahead + 1):
            responses = list(pool.map(partial(_reply, client, fetch), page_batch))
            yield from responses
            if not all(response["has_reviews"] for response in responses):
                return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        with ThreadPoolExecutor(look_ahead + 1) as pool:
            for fetch in (row for batch in batches for row in batch.to_pylist()):
                for response_batch in batched(
                    paginate(client, pool, fetch), _RESPONSES_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(response_batch, arrow_schema)

    return fetches_df.mapInArrow(fetch_partition, schema)


def _reply(client: PageClient, fetch: dict, page: int) -> dict:
    try:
        status, body = client(
            fetch["market"], fetch["product_id"], page, fetch["start_day"]
        )
    except Exception as error:
        status, body = None, f"{type(error).__name__}: {error}"
    response = {
        "page": page,
        "fetched_at": datetime.datetime.now(datetime.UTC),
        "status": status,
        "body": body,
    }
    return fetch | response | {"has_reviews": status == 200 and _has_reviews(body)}


def _has_reviews(body: str | None) -> bool:
    try:
        reviews = json.loads(body)["reviews"]
    except (ValueError, TypeError, KeyError):
        return False
    return isinstance(reviews, list) and bool(reviews)
