"""Tests for feed pagination. All responses, including malformed ones, are synthetic; no network requests are made."""

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from pathlib import Path

import pytest

from flagfall.audits.fetches import page_audit
from flagfall.sources.feed import NO_RESPONSE_STATUS, HttpFeed, http_get
from tests.samples import to_json_array, ride, table

JANUARY = dt.date(2023, 1, 1)
URL = "https://feed.example/trips.json"


def page(start: int, end: int) -> str:
    """Build a JSON page in which each record's ``vendorid`` is its offset."""
    return to_json_array(ride(vendorid=offset) for offset in range(start, end))


@dataclass(frozen=True)
class StubHttpGet:
    """Stub for ``http_get``. Logs each request to a file because it runs on executors."""

    log: Path
    records: int
    refusals_at_ten: int = 0

    def __call__(self, url: str, timeout_seconds: float) -> tuple[int, str | None]:
        query_params = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        offset = int(query_params["$offset"])
        limit = int(query_params["$limit"])
        with self.log.open("a") as log_file:
            log_file.write(f"{offset}\n")
        if offset == 10 and self.offsets().count(10) <= self.refusals_at_ten:
            return 503, None
        return 200, page(offset, min(offset + limit, self.records))

    def offsets(self) -> list[int]:
        return sorted(map(int, self.log.read_text().split()))


def read_landed_offsets(base_dir: Path) -> list[int]:
    files = sorted(base_dir.glob("bronze/api_data_1/part-*"))
    return [
        int(json.loads(line)["vendorid"])
        for file in files
        for line in file.read_text().splitlines()
    ]


def test_page_url_includes_month_filter_order_offset_and_limit():
    url = HttpFeed(URL + "?lang=en").page_url(dt.date(2023, 12, 1), offset=20, limit=10)
    assert dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query)) == {
        "lang": "en",
        "$where": "tpep_pickup_datetime >= '2023-12-01T00:00:00' AND tpep_pickup_datetime < '2024-01-01T00:00:00'",
        "$order": "tpep_pickup_datetime,:id",
        "$offset": "20",
        "$limit": "10",
    }


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (urllib.error.HTTPError(URL, 429, "busy", {}, None), 429),
        (TimeoutError(), NO_RESPONSE_STATUS),
    ],
)
def test_failed_request_returns_status_instead_of_raising(monkeypatch, error, status):
    def raise_error(url, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", raise_error)
    assert http_get(URL, 1) == (status, None)
