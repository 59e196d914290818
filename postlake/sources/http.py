"""An HTTP fetcher with per-host rate limiting and validation of untrusted URLs."""

import ipaddress
import socket
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from http.client import HTTPException
from types import SimpleNamespace
from urllib import request
from urllib.parse import quote, urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from postlake.functions.names import url_host
from postlake.schemas import BINARY, INT, STRING, concat_schemas, record
from postlake.session import get_shuffle_partitions
from postlake.sources.fetchers import TOO_LARGE
from postlake.workspace import materialize_with_metrics

USER_AGENT = "postlake"
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
URLS_PER_BATCH = 32

_RESPONSE_SCHEMA = record(http_status=INT, body=BINARY, error=STRING, _redirect=STRING)

# Status code, ``Location`` header and body. The body is None if it exceeds the size limit.
Response = tuple[int, str | None, bytes | None]


def send_request(url: str, timeout: float, max_bytes: int | None) -> Response:
    """Send a GET without following redirects. Each MB read extends the deadline by ``timeout``."""
    opener = request.OpenerDirector()
    opener.addheaders = [("User-Agent", USER_AGENT)]
    for handler in (request.ProxyHandler, request.HTTPHandler, request.HTTPSHandler):
        opener.add_handler(handler())
    deadline = time.monotonic() + timeout
    with opener.open(
        quote(url, safe="%/:=&?~#+!$,;'@()*[]"), timeout=timeout
    ) as response:
        body = bytearray()
        while chunk := response.read1(1 << 16):
            body += chunk
            if max_bytes is not None and len(body) > max_bytes:
                return response.status, response.headers.get("Location"), None
            if time.monotonic() > deadline + timeout * len(body) / 1e6:
                raise TimeoutError("body took too long")
        if response.length:
            raise HTTPException(f"body ended {response.length} bytes early")
        return response.status, response.headers.get("Location"), bytes(body)


def resolve_host(host: str) -> list[str]:
    """Return a host's IP addresses, or an empty list if DNS resolution fails."""
    try:
        return [
            entry[4][0]
            for entry in socket.getaddrinfo(host, None, type=socket.SOCK_STREAM)
        ]
    except socket.gaierror:
        return []


@dataclass(frozen=True)
class HttpFetcher:
    """Download URLs with timeouts, redirects, per-host rate limiting and an optional size limit.

    Each host's URLs are hashed into ``lanes_per_host`` buckets (lanes) that split its rate limit
    equally. This enforces the limit across the cluster without coordination and avoids skew from
    large hosts. Redirects are repartitioned by target host, so they respect its rate limit too.

    Hosts with private IP addresses are rejected. The connection resolves the host again, so this
    guards against accidental internal requests but does not replace a firewall.
    """

    requests_per_second: float = 20.0
    lanes_per_host: int = 8
    threads_per_task: int = 8
    timeout: float = 20.0
    max_redirects: int = 5
    max_bytes: int | None = None
    allow_private_hosts: bool = False
    send: Callable[[str, float, int], Response] = send_request
    resolve: Callable[[str], list[str]] = resolve_host

    def __call__(self, requests: DataFrame) -> DataFrame:
        is_redirected = col("_redirect").isNotNull()
        pending = requests.withColumn("_target", col("url"))
        completed = []
        for hop in range(self.max_redirects + 1):
            responses, metrics = materialize_with_metrics(
                self._ask(pending, hop), n_redirected=count_if(is_redirected)
            )
            completed.append(responses.where(~is_redirected).drop("_redirect"))
            if not metrics["n_redirected"]:
                break
            target = col("_redirect").alias("_target")
            pending = responses.where(is_redirected).select(*requests.columns, target)
        return reduce(DataFrame.union, completed)

    def _ask(self, requests: DataFrame, hop: int) -> DataFrame:
        """Send one request to each row's ``_target`` URL."""
        url = col("url")
        n_partitions = get_shuffle_partitions(requests.sparkSession)
        salted_df = requests.withColumn(
            "_lane", pmod(xxhash64(url), lit(self.lanes_per_host))
        )
        # Interleave hosts within a task so one host's rate limit waits overlap with other downloads.
        partitioned_df = salted_df.repartition(
            n_partitions, url_host(col("_target")), "_lane"
        )
        interleaved_df = partitioned_df.sortWithinPartitions(F.hash(url))
        schema = concat_schemas(salted_df.schema, _RESPONSE_SCHEMA)
        fetch_partition = partial(_fetch_batches, SimpleNamespace(**vars(self)), hop)
        return interleaved_df.mapInArrow(fetch_partition, schema).drop(
            "_lane", "_target"
        )


def _fetch_batches(
    settings: SimpleNamespace, hop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    client = _Client(settings, hop)
    with ThreadPoolExecutor(settings.threads_per_task) as pool:
        for batch in batches:
            for start in range(0, len(batch), URLS_PER_BATCH):
                chunk = batch.slice(start, URLS_PER_BATCH)
                urls, lanes = chunk["_target"].to_pylist(), chunk["_lane"].to_pylist()
                response_columns = zip(*pool.map(client.fetch, urls, lanes))
                for field, values in zip(
                    to_arrow_schema(_RESPONSE_SCHEMA), response_columns
                ):
                    chunk = chunk.append_column(field, pa.array(values, field.type))
                yield chunk


class _Client:
    """HTTP client shared by a task's threads, with per-lane rate limiting and a DNS cache."""

    LOOKUP_SECONDS = 60

    def __init__(self, settings: SimpleNamespace, hop: int):
        self._settings, self._hop = settings, hop
        self._interval = settings.lanes_per_host / settings.requests_per_second
        # Wait one interval on redirect hops: any lane may have sent a request as the last hop ended.
        self._first_turn = time.monotonic() + (self._interval if hop else 0)
        self._lock = threading.Lock()
        self._next_turn: dict[tuple[str, int], float] = {}
        self._lookups: dict[str, tuple[float, list[str]]] = {}

    def fetch(
        self, url: str, lane: int
    ) -> tuple[int | None, bytes | None, str | None, str | None]:
        """Send one request and return its status, body, error and redirect URL."""
        settings = self._settings
        try:
            self._wait_for_turn(self._allowed_host(url), lane)
            status, location, body = settings.send(
                url, settings.timeout, settings.max_bytes
            )
            if status not in REDIRECT_STATUSES or not location:
                return status, body, TOO_LARGE if body is None else None, None
            if self._hop == settings.max_redirects:
                return status, None, "too many redirects", None
            return status, None, None, urljoin(url, location)
        except (OSError, HTTPException, ValueError, OverflowError) as error:
            return None, None, f"{type(error).__name__}: {error}", None

    def _allowed_host(self, url: str) -> str:
        parts = urlsplit(url)
        host = parts.hostname
        if parts.scheme not in ("http", "https") or not host:
            raise ValueError("not an http or https URL")
        if "@" in parts.netloc:
            raise ValueError("a user name in a URL hides its host")
        expires_at, addresses = self._lookups.get(host, (0.0, []))
        if time.monotonic() >= expires_at:
            addresses = self._settings.resolve(host)
            self._lookups[host] = time.monotonic() + self.LOOKUP_SECONDS, addresses
        if not addresses:
            raise OSError(f"unknown host {host}")
        is_public = all(
            ipaddress.ip_address(address).is_global for address in addresses
        )
        if not is_public and not self._settings.allow_private_hosts:
            raise ValueError(f"{host} has a private address")
        return host

    def _wait_for_turn(self, host: str, lane: int) -> None:
        with self._lock:
            now = time.monotonic()
            send_at = max(now, self._next_turn.get((host, lane), self._first_turn))
            self._next_turn[host, lane] = send_at + self._interval
        time.sleep(send_at - now)
