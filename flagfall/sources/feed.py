"""The paginated trip feed, fetched live over HTTP or replayed from a table of recorded responses."""

import datetime as dt
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.joins import measured
from flagfall.operators.months import next_month
from flagfall.schemas import PICKUP_FIELD

PAGE_SIZE = 10_000

# A fetch is a single extraction of one month of trips.
FETCH_SCHEMA = {"fetch_id": "bigint", "month_start": "date", "max_rows": "bigint"}

# Sentinel HTTP status for requests that received no complete response.
NO_RESPONSE_STATUS = 0
_RETRYABLE_STATUSES = (NO_RESPONSE_STATUS, 429, 500, 502, 503, 504)

_RESPONSE_DDL = "fetch_id bigint, page_offset bigint, http_status int, body string"


class Feed(Protocol):
    """A source that serves a month's trips in pickup order with offset-based pagination."""

    @property
    def pages_ahead(self) -> int | None:
        """The number of pages to request before checking for the end of a month, or None to request all at once."""

    def answer(self, requests_df: DataFrame, page_size: int) -> DataFrame:
        """Fetch the pages in ``[first_offset, end_offset)`` for each ``fetch_id`` and ``month_start``.

        Returns at most one ``http_status`` and ``body`` per ``fetch_id`` and ``page_offset``.
        """


@dataclass(frozen=True)
class RecordedFeed:
    """A feed that replays stored responses, using the one with the highest ``response_id`` for each request."""

    responses: DataFrame
    pages_ahead: int | None = None

    def fetches(self) -> DataFrame:
        """Return one row per recorded fetch, with its earliest month and lowest row limit."""
        return self.responses.groupBy("fetch_id").agg(
            F.min("month_start").alias("month_start"),
            F.min("max_rows").alias("max_rows"),
        )

    def answer(self, requests_df: DataFrame, page_size: int) -> DataFrame:
        offset = F.col("page_offset")
        # A shuffle join would send all pages of a fetch to one task, which would then also have to parse them.
        ranges_df = measured(
            requests_df.select("fetch_id", "first_offset", "end_offset")
        )
        matched_df = self.responses.join(ranges_df, "fetch_id").filter(
            (offset >= F.col("first_offset"))
            & (offset < F.col("end_offset"))
            & (offset % page_size == 0)
        )
        return latest_responses(matched_df)


def latest_responses(responses_df: DataFrame) -> DataFrame:
    """Return the latest response for each fetch and page offset."""
    latest = F.max_by(F.struct("http_status", "body"), "response_id").alias("latest")
    return (
        responses_df.groupBy("page_offset", "fetch_id")
        .agg(latest)
        .select("fetch_id", "page_offset", "latest.*")
    )


def http_get(url: str, timeout_seconds: float) -> tuple[int, str | None]:
    """Return the status and body of a GET request. Errors become statuses, so they fail the fetch and not the job."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException, UnicodeDecodeError):
        return NO_RESPONSE_STATUS, None


@dataclass(frozen=True)
class HttpFeed:
    """A live endpoint that supports ``$where``, ``$order``, ``$offset`` and ``$limit``. Requests run on executors.

    ``order`` uses the endpoint's row id as a tie-breaker because pickup times are not unique, and paginating over a
    non-deterministic order could duplicate or skip records.
    """

    url: str
    order: str = f"{PICKUP_FIELD},:id"
    connections: int = 8
    pages_ahead: int | None = 32
    timeout_seconds: float = 120
    attempts: int = 3
    backoff_seconds: float = 2
    get: Callable[[str, float], tuple[int, str | None]] = http_get

    def page_url(self, month_start: dt.date, offset: int, limit: int) -> str:
        start, end = (
            f"'{day}T00:00:00'" for day in (month_start, next_month(month_start))
        )
        query_params = {
            "$where": f"{PICKUP_FIELD} >= {start} AND {PICKUP_FIELD} < {end}",
            "$order": self.order,
            "$offset": offset,
            "$limit": limit,
        }
        separator = "&" if "?" in self.url else "?"
        return (
            self.url
            + separator
            + urllib.parse.urlencode(
                query_params, quote_via=urllib.parse.quote, safe="$"
            )
        )

    def answer(self, requests_df: DataFrame, page_size: int) -> DataFrame:
        offsets = F.sequence("first_offset", F.col("end_offset") - 1, F.lit(page_size))
        pages_df = requests_df.select(
            "fetch_id", "month_start", F.explode(offsets).alias("page_offset")
        )
        partition_id = (F.col("page_offset") / page_size % self.connections).cast("int")
        return pages_df.repartitionById(self.connections, partition_id).mapInArrow(
            lambda batches: self._download(batches, page_size), _RESPONSE_DDL
        )

    def _download(
        self, batches: Iterator[pa.RecordBatch], page_size: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                status, body = self._get_patiently(
                    self.page_url(page["month_start"], page["page_offset"], page_size)
                )
                yield pa.record_batch(
                    {
                        "fetch_id": pa.array([page["fetch_id"]], pa.int64()),
                        "page_offset": pa.array([page["page_offset"]], pa.int64()),
                        "http_status": pa.array([status], pa.int32()),
                        "body": pa.array([body], pa.string()),
                    }
                )

    def _get_patiently(self, url: str) -> tuple[int, str | None]:
        status, body = self.get(url, self.timeout_seconds)
        for retry in range(self.attempts - 1):
            if status not in _RETRYABLE_STATUSES:
                break
            time.sleep(self.backoff_seconds * 2**retry)
            status, body = self.get(url, self.timeout_seconds)
        return status, body
