"""Test fetching and landing API responses, using synthetic local files and stubbed HTTP responses as the feed."""

import io
import json
import time
from datetime import UTC, datetime
from http.client import HTTPResponse
from types import SimpleNamespace
from urllib import request

import pytest
from pyspark.sql.functions import isnull, to_json

from obslake.plans.ingest import ingest, land_responses
from obslake.sources import fetch, scratch
from obslake.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, at, data_files, collect_sorted_rows, table


def landed(zone_path):
    """Return the partition directory and parsed envelope of each landed record."""
    return [
        (path.rpartition("/")[0], json.loads(line))
        for path, content in sorted(data_files(zone_path).items())
        for line in content.splitlines()
    ]


def test_fetch_returns_failures_as_rows_and_does_not_refetch(spark, tmp_path):
    for name, content in {
        "good": b'{"a": "\xc2\xb0"}',
        "latin": b"\xb0",
        "text": b"hello",
    }.items():
        (tmp_path / name).write_bytes(content)
    urls = [
        (name, (tmp_path / name).as_uri())
        for name in ("good", "latin", "text", "absent")
    ]
    requests_df = create_small_dataframe(
        spark, [*urls, ("null", None), ("other", "data:,1")], "name string, url string"
    )
    responses_df = fetch.fetch_json(requests_df, schemes=["file"], tasks=2)
    (tmp_path / "good").write_bytes(b"changed since")
    assert_rows_equal(
        responses_df.select(
            "name", "outcome", "body_text", to_json("payload"), isnull("error")
        ),
        [
            ("good", "ok", '{"a": "°"}', '{"a":"°"}', True),
            ("text", "ok", "hello", None, True),
            ("latin", "not_utf8", None, None, False),
            *(
                (name, "unreachable", None, None, False)
                for name in ("absent", "null", "other")
            ),
        ],
    )


def test_file_urls_are_rejected_by_default(spark, tmp_path):
    (tmp_path / "private").write_text("{}")
    requests_df = create_small_dataframe(
        spark, [((tmp_path / "private").as_uri(),)], "url string"
    )
    [(body, error)] = collect_sorted_rows(
        fetch.fetch_urls(requests_df, tasks=1).select("body", "error")
    )
    assert body is None and "not allowed" in error


class StubHttpClient(request.HTTPHandler):
    """HTTP handler that returns the same raw response for every request without opening a socket."""

    def __init__(self, wire: bytes, delay: float):
        super().__init__()
        self.wire, self.delay, self.calls = wire, delay, 0

    def http_open(self, req):
        self.calls += 1
        time.sleep(self.delay)
        response = HTTPResponse(
            SimpleNamespace(makefile=lambda mode: io.BytesIO(self.wire))
        )
        response.begin()
        return response


@pytest.mark.parametrize(
    ("wire", "delay", "status", "error"),
    [
        (b"HTTP/1.1 203 Fine\r\nContent-Length: 2\r\n\r\n{}", 0, 203, None),
        (b"HTTP/1.1 429 Slow down\r\n\r\n", 0, 429, "429"),
        (b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n{}", 0, None, "IncompleteRead"),
        (b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\n{}", 1.1, None, "TimeoutError"),
        (
            b"HTTP/1.1 302 Moved\r\nLocation: ftp://feed.example/x\r\n\r\n",
            0,
            None,
            "not allowed",
        ),
        (b"gibberish\r\n", 0, None, "BadStatusLine"),
    ],
)
def test_http_responses_and_errors_are_recorded_without_retry(
    wire, delay, status, error
):
    stub = StubHttpClient(wire, delay)
    opener = request.build_opener(
        fetch._RequestGuard(fetch.WEB_SCHEMES), request.ProxyHandler({}), stub
    )
    response = fetch._fetch_one(opener, 1, "http://feed.example/v1")
    assert (response.get("status"), stub.calls) == (status, 1)
    assert error in response["error"] if error else response["body"] == b"{}"


@pytest.mark.parametrize("delay", [0.4, 3])
def test_total_timeout_covers_slow_headers_and_redirects(delay):
    stub = StubHttpClient(b"HTTP/1.1 302 Moved\r\nLocation: further/\r\n\r\n", delay)
    opener = request.build_opener(
        fetch._RequestGuard(fetch.WEB_SCHEMES), request.ProxyHandler({}), stub
    )
    response = fetch._fetch_one(opener, 1, "http://feed.example/v1/")
    assert "TimeoutError" in response["error"] and response["elapsed_ms"] < 2000
    time.sleep(1)
    assert stub.calls <= 3


def test_land_responses_appends_one_record_per_poll(spark, tmp_path):
    year_end = at(days=-5, microseconds=-1)
    first_batch = [
        (1, 7, year_end, 200, 9, b'{"a":\n1}'),
        (2, 7, year_end, 200, 9, b'{"a":\n1}'),
    ]
    land_responses(
        table(spark, "api_responses", first_batch * 2),
        str(tmp_path),
        "staging",
        "mirror",
    )
    first_batch_files = data_files(tmp_path / "staging")
    second_batch = [
        (3, 7, at(days=-5), 200, None, b"null"),
        (4, 7, at(), 503, 9, b"busy"),
    ]
    log_df = land_responses(
        table(spark, "api_responses", second_batch), str(tmp_path), "staging", "mirror"
    )

    assert first_batch_files.items() <= data_files(tmp_path / "staging").items()
    envelope_2025 = {
        "ingested_at": "2025-12-31T23:59:59.999999+00:00",
        "source": "mirror",
        "payload": {"a": 1},
    }
    envelope_2026 = {
        "ingested_at": "2026-01-01T00:00:00+00:00",
        "source": "mirror",
        "payload": None,
    }
    assert landed(tmp_path / "staging") == [
        *[("year=2025/month=12/day=31", envelope_2025)] * 2,
        ("year=2026/month=01/day=01", envelope_2026),
    ]
    assert_rows_equal(
        log_df.select("poll_id", "outcome", "body"),
        [(3, "landed", None), (4, "http_error", b"busy")],
    )


def test_live_ingest_polls_enabled_targets_and_sets_current_timestamp(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    endpoint = (tmp_path / "feed").as_uri()
    (tmp_path / "feed?latitude=1.0000&longitude=2.0000&current=t").write_text(
        '{"latitude": 1.02}'
    )
    targets = [
        (1, None, endpoint, 1.0, 2.0, ["t"], True),
        (2, None, endpoint, 1.0, 2.0, ["t"], False),
        (3, None, endpoint, 5.0, 5.0, ["t"], True),
        (4, None, endpoint, 99.0, 2.0, ["t"], True),
    ]
    start_time = datetime.now(UTC)
    log_df = ingest(
        table(spark, "poll_targets", targets),
        str(tmp_path / "lake"),
        schemes=["file"],
        tasks=2,
    )

    outcomes_df = log_df.selectExpr("target_id", "outcome", "split_part(error, ':', 1)")
    assert_rows_equal(
        outcomes_df,
        [
            (1, "landed", None),
            (3, "http_error", "URLError"),
            (4, "http_error", "bad_coordinates"),
        ],
    )
    [(_, envelope)] = landed(tmp_path / "lake/raw")
    assert envelope["payload"] == {"latitude": 1.02}
    assert (
        start_time
        <= datetime.fromisoformat(envelope["ingested_at"])
        <= datetime.now(UTC)
    )
    assert not any((tmp_path / "shared/obslake").iterdir())
