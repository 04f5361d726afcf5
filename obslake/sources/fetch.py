"""Fetch the URLs in a DataFrame in parallel on the executors."""

import threading
import time
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException, IncompleteRead
from urllib import request
from urllib.error import HTTPError
from urllib.parse import urldefrag, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from obslake.functions.documents import decode_json, decode_utf8
from obslake.functions.polls import REQUEST_TIMEOUT_SECONDS
from obslake.sources.scratch import materialize
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WEB_SCHEMES = ("http", "https")

_RESPONSE_SCHEMA = pa.schema(
    {
        "polled_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": pa.binary(),
        "error": pa.string(),
    }
)
_CHUNK_BYTES = 1 << 16
_BODIES_PER_BATCH = 1_000


def fetch_urls(requests: DataFrame, **options) -> DataFrame:
    """Run :func:`fetch_urls_lazily` and materialize the responses, so later actions do not fetch them again.

    Requests are repeated only if a task is lost before it finishes.
    """
    return materialize(fetch_urls_lazily(requests, **options), "fetch")


def fetch_urls_lazily(
    requests: DataFrame,
    url_column: str = "url",
    timeout: float = REQUEST_TIMEOUT_SECONDS,
    schemes: Collection[str] = WEB_SCHEMES,
    tasks: int | None = None,
    connections_per_task: int = 8,
) -> DataFrame:
    """GET each URL without retries and replace the URL column with the response columns.

    The response columns are ``polled_at``, ``status``, ``elapsed_ms``, ``body`` and ``error``. A failed request sets
    ``error`` instead of failing the job. URLs and redirects outside ``schemes`` are rejected, so input URLs cannot
    read an executor's local files. At most ``tasks * connections_per_task`` requests run concurrently.

    ``timeout`` covers the whole request, including redirects. Results are not persisted: every action fetches again.
    """
    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    schema = StructType(
        [*requests.drop(url_column).schema, *from_arrow_schema(_RESPONSE_SCHEMA)]
    )
    fetch = partial(
        _fetch_batches, url_column, timeout, tuple(schemes), connections_per_task
    )
    return requests.repartition(tasks).mapInArrow(fetch, schema)


def fetch_text(requests: DataFrame, **options) -> DataFrame:
    """Run :func:`fetch_urls` and add ``body_text`` and an ``outcome`` of ``ok``, ``not_utf8`` or ``unreachable``."""
    succeeded = col("error").isNull()
    text = when(succeeded, decode_utf8(col("body")))
    invalid_utf8 = succeeded & text.isNull()
    return fetch_urls(requests, **options).withColumns(
        {
            "outcome": when(~succeeded, "unreachable")
            .when(invalid_utf8, "not_utf8")
            .otherwise("ok"),
            "body_text": text,
            "error": when(invalid_utf8, "the body is not valid UTF-8").otherwise(
                col("error")
            ),
        }
    )


def fetch_json(requests: DataFrame, **options) -> DataFrame:
    """Run :func:`fetch_text` and add the variant column ``payload``, which is null unless the body is strict JSON."""
    return fetch_text(requests, **options).withColumn(
        "payload", decode_json(col("body_text"))
    )


class _RequestGuard(request.BaseHandler):
    """Enforces the scheme allowlist and the deadline on every request, including redirects.

    Runs before any other handler, in the request's :class:`_Download` thread.
    """

    def __init__(self, schemes: Collection[str]):
        self.schemes = schemes

    def default_open(self, req: request.Request) -> None:
        scheme = urlsplit(req.full_url).scheme
        if scheme not in self.schemes:
            raise ValueError(f"the scheme {scheme!r} is not allowed")
        req.timeout = threading.current_thread().seconds_left()


class _Download(threading.Thread):
    """A single request with an overall deadline. Socket timeouts reset on every packet and do not cover DNS lookups,
    so the request runs in its own thread, which the caller can join with a timeout."""

    def __init__(self, opener: request.OpenerDirector, url: str, timeout: float):
        super().__init__(daemon=True)
        self.opener = opener
        self.url = url
        self.deadline = time.monotonic() + timeout
        self.answer = {"error": "TimeoutError: no answer within the time limit"}

    def seconds_left(self) -> float:
        if (remaining := self.deadline - time.monotonic()) <= 0:
            raise TimeoutError("no answer within the time limit")
        return remaining

    def run(self) -> None:
        try:
            with self.opener.open(urldefrag(self.url).url) as response:
                self.answer = {
                    "body": self._read(response),
                    "status": response.status or 200,
                }
        except HTTPError as exc:
            exc.close()
            self.answer = {"status": exc.code, "error": str(exc)}
        except (OSError, ValueError, HTTPException) as exc:
            self.answer = {"error": f"{type(exc).__name__}: {exc}"}

    def _read(self, response) -> bytes:
        body = bytearray()
        while self.seconds_left() and (chunk := response.read1(_CHUNK_BYTES)):
            body += chunk
        if missing_bytes := getattr(response, "length", None):
            raise IncompleteRead(bytes(body), missing_bytes)
        return bytes(body)


def _fetch_batches(
    url_column: str,
    timeout: float,
    schemes: Collection[str],
    connections: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fetch_one = partial(
        _fetch_one, request.build_opener(_RequestGuard(schemes)), timeout
    )
    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, _BODIES_PER_BATCH):
                rows = batch.slice(start, _BODIES_PER_BATCH)
                results = list(pool.map(fetch_one, rows[url_column].to_pylist()))
                responses = pa.RecordBatch.from_pylist(results, _RESPONSE_SCHEMA)
                rows = rows.drop_columns([url_column])
                yield pa.record_batch(
                    rows.columns + responses.columns,
                    rows.schema.names + _RESPONSE_SCHEMA.names,
                )


def _fetch_one(opener: request.OpenerDirector, timeout: float, url: str | None) -> dict:
    started = time.monotonic()
    download = _Download(opener, url or "", timeout)
    download.start()
    download.join(timeout)
    return {
        **download.answer,
        "polled_at": datetime.now(UTC),
        "elapsed_ms": int((time.monotonic() - started) * 1000),
    }
