"""HTTP client for the live sales feed."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http.client import HTTPException
from urllib import error, request

import pyarrow as pa

HttpGet = Callable[[str, float], tuple[int, str | None]]

CONCURRENT_REQUESTS = 16


def http_get(url: str, timeout: float) -> tuple[int, str | None]:
    """Send a GET request and return its status and body, timing out after ``timeout`` seconds."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"not an HTTP address: {url}")
    deadline = time.monotonic() + timeout
    try:
        with request.urlopen(url, timeout=timeout) as response:
            body = bytearray()
            while chunk := response.read1():
                if time.monotonic() > deadline:
                    raise TimeoutError(url)
                body += chunk
            return response.status, body.decode(errors="replace")
    except error.HTTPError as exc:
        return exc.code, None


def answer_calls(
    get: HttpGet, timeout: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Request each row's ``url`` once, and add ``http_status``, ``wait_ms`` and ``body``."""
    with ThreadPoolExecutor(CONCURRENT_REQUESTS) as pool:
        for batch in filter(len, batches):
            responses = pool.map(
                partial(_timed_get, get, timeout), batch["url"].to_pylist()
            )
            statuses, latencies_ms, bodies = zip(*responses)
            yield (
                batch.append_column("http_status", pa.array(statuses, pa.int32()))
                .append_column("wait_ms", pa.array(latencies_ms, pa.int32()))
                .append_column("body", pa.array(bodies, pa.string()))
            )


def _timed_get(
    get: HttpGet, timeout: float, url: str
) -> tuple[int | None, int | None, str | None]:
    start_time = time.monotonic()
    try:
        status, body = get(url, timeout)
    except (OSError, HTTPException, ValueError):
        return None, None, None
    return status, round((time.monotonic() - start_time) * 1000), body
