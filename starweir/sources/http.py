"""Fetch a DataFrame of URLs over HTTP on the executors."""

from __future__ import annotations

import gzip
import string
import sys
import time
import urllib.request
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException, IncompleteRead
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

MIN_ERROR_STATUS = 400

_DEFAULT_HEADERS = {
    "User-Agent": "starweir",
    "Accept": "application/json",
    "Accept-Encoding": "gzip",
}
_BATCH_CHARS = 8 << 20
_ROW_CHARS = 256
_READ_SIZE = 1 << 16
RESPONSE_SCHEMA = pa.schema(
    {
        "polled_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "payload": pa.string(),
        "fetch_error": pa.string(),
    }
)

# This module runs on the executors. Pickle it by value so they do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FetchResult(NamedTuple):
    """The result of one request: an HTTP status and body, or an error message if the fetch failed."""

    polled_at: datetime
    http_status: int | None
    payload: str | None
    fetch_error: str | None


class _SameOriginRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Redirect handler that forwards custom headers only to the same origin (scheme, host and port).

    Each redirect's timeout is the time remaining until the original request's deadline.
    """

    def redirect_request(self, request, response, status, reason, headers, new_url):
        new_request = super().redirect_request(
            request, response, status, reason, headers, new_url
        )
        if _get_origin(new_url) != _get_origin(request.full_url):
            new_request.headers.clear()
        response.close()
        new_request.deadline, request.timeout = request.deadline, _time_left(
            request.deadline
        )
        return new_request


@dataclass(frozen=True)
class HttpClient:
    """An HTTP client with bounded concurrency.

    At most `tasks` times `requests_per_task` requests are in flight; `tasks` defaults to the cluster's
    core count. `timeout` is in seconds per request, including redirects. `headers` may contain credentials,
    so they are dropped on cross-origin redirects. `handlers` are extra `urllib` handlers, e.g. for
    authentication. Without extra handlers, only http and https URLs are opened, so input URLs cannot make
    an executor read its local files.
    """

    timeout: float = 30.0
    tasks: int | None = None
    requests_per_task: int = 8
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    handlers: Sequence[urllib.request.BaseHandler] = ()

    def opener(self) -> urllib.request.OpenerDirector:
        """Build the URL opener for one task. It follows redirects and honours proxy settings."""
        opener = urllib.request.OpenerDirector()
        opener.addheaders = list(_DEFAULT_HEADERS.items())
        for handler in (
            *self.handlers,
            urllib.request.ProxyHandler(),
            urllib.request.HTTPHandler(),
            urllib.request.HTTPSHandler(),
            _SameOriginRedirectHandler(),
            urllib.request.HTTPErrorProcessor(),
            urllib.request.HTTPDefaultErrorHandler(),
            urllib.request.UnknownHandler(),
        ):
            opener.add_handler(handler)
        return opener

    def get(
        self, opener: urllib.request.OpenerDirector, url: str | None
    ) -> FetchResult:
        """Fetch one URL. An HTTP error status is returned as a normal response, including its body."""
        started_at = datetime.now(UTC)
        deadline = time.monotonic() + self.timeout
        try:
            request = urllib.request.Request(
                _encode_url(url or ""), headers=self.headers
            )
            request.deadline = deadline
            try:
                response = opener.open(request, timeout=self.timeout)
            except HTTPError as error_response:
                response = error_response
            with response:
                return FetchResult(
                    started_at, response.status, _read_text(response, deadline), None
                )
        except (OSError, EOFError, HTTPException, ValueError, zlib.error) as error:
            return FetchResult(
                started_at, None, None, f"{type(error).__name__}: {error}"
            )

    def get_all(
        self, opener: urllib.request.OpenerDirector, urls: Iterable[str | None]
    ) -> Iterator[FetchResult]:
        """Fetch URLs concurrently and yield results in input order. Prefetching is bounded to limit memory use."""
        with ThreadPoolExecutor(self.requests_per_task) as pool:
            futures = deque()
            for url in urls:
                futures.append(pool.submit(self.get, opener, url))
                if len(futures) > 4 * self.requests_per_task:
                    yield futures.popleft().result()
            while futures:
                yield futures.popleft().result()


def fetch(
    requests: DataFrame, client: HttpClient | None = None, url_col: str = "url"
) -> DataFrame:
    """Fetch the URL in `url_col` for each row and add `polled_at`, `http_status`, `payload` and `fetch_error`.

    Failed requests do not fail the job or drop rows. Every action on the result repeats all requests, so
    materialize it before use, as `starweir.ingest.polling.land_payloads` does.
    """
    client = client or HttpClient()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = client.opener()
        for batch in batches:
            responses = map(
                FetchResult._asdict,
                client.get_all(opener, batch.column(url_col).to_pylist()),
            )
            for response_batch in batch_responses(responses, RESPONSE_SCHEMA):
                columns = [
                    *batch.slice(0, len(response_batch)).columns,
                    *response_batch.columns,
                ]
                yield pa.record_batch(
                    columns, [*batch.schema.names, *RESPONSE_SCHEMA.names]
                )
                batch = batch.slice(len(response_batch))

    num_partitions = (
        client.tasks or requests.sparkSession.sparkContext.defaultParallelism
    )
    schema = StructType([*requests.schema, *from_arrow_schema(RESPONSE_SCHEMA)])
    return requests.repartition(num_partitions).mapInArrow(fetch_partition, schema)


def batch_responses(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer response rows into Arrow batches, flushing at `_BATCH_CHARS`. Payloads are never split or truncated."""
    buffer, buffered_chars = [], 0
    for row in rows:
        buffer.append(row)
        buffered_chars += len(row["payload"] or "") + _ROW_CHARS
        if buffered_chars >= _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _encode_url(url: str) -> str:
    """IDNA-encode the host and percent-encode the rest of the URL, preserving existing escapes."""
    host = urlsplit(url).netloc
    encoded_host = host if host.isascii() else host.encode("idna").decode()
    return quote(url.strip().replace(host, encoded_host, 1), safe=string.punctuation)


def _time_left(deadline: float) -> float:
    if (seconds := deadline - time.monotonic()) <= 0:
        raise TimeoutError("the answer took too long")
    return seconds


def _get_origin(url: str) -> tuple[str, str]:
    parts = urlsplit(url)
    return parts.scheme, parts.netloc.lower()


def _read_text(response, deadline: float) -> str:
    """Read and decode the full body by `deadline`. A socket timeout alone would not stop a slowly streamed response."""
    body = bytearray()
    while chunk := response.read1(_READ_SIZE):
        _time_left(deadline)
        body += chunk
    if missing_bytes := getattr(response, "length", None):
        raise IncompleteRead(bytes(body), missing_bytes)
    if response.headers.get("Content-Encoding", "").lower() == "gzip":
        body = gzip.decompress(body)
    try:
        return body.decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )
    except LookupError:
        return body.decode(errors="replace")
