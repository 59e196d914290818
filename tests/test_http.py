"""Tests for the HTTP fetcher, using stubbed DNS and responses instead of the network."""

import io
import time
from http.client import HTTPException, HTTPResponse
from types import SimpleNamespace
from urllib import request

import pytest

from postlake.operators.images import fetch
from postlake.plans.downloads import fetch_images_live
from postlake.plans.sql import STORED_MEDIA_URLS
from postlake.sources.http import HttpFetcher, send_request
from tests.comparing import assert_matches_sql, assert_rows

PUBLIC_ADDRESS = "93.184.216.34"


def _make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_handles_redirects_failures_and_forbidden_targets(spark):
    responses = {
        "http://a.example/ok": (200, None, b"body"),
        "http://a.example/moved": (302, "ok", b""),
        "http://a.example/loop": (301, "/loop", b""),
        "http://a.example/inside": (302, "http://private.example/", b""),
        "http://a.example/disk": (302, "file:///etc/hostname", b""),
        "http://a.example/gone": (404, None, b"page"),
        "http://a.example/huge": (200, None, None),
    }
    addresses = {
        "a.example": [PUBLIC_ADDRESS],
        "private.example": [PUBLIC_ADDRESS, "10.0.0.1"],
    }

    def fake_send(url, timeout, max_bytes):
        if url not in responses:
            raise TimeoutError("timed out")
        return responses[url]

    expected = {
        "http://a.example/ok": (None, b"body"),
        "http://a.example/moved": (None, b"body"),
        "http://a.example/loop": ("too many redirects", None),
        "http://a.example/inside": (
            "ValueError: private.example has a private address",
            None,
        ),
        "http://a.example/disk": ("ValueError: not an http or https URL", None),
        "http://a.example/gone": ("HTTP 404", None),
        "http://a.example/huge": ("too_large", None),
        "http://a.example/slow": ("TimeoutError: timed out", None),
        "http://b.example/": ("OSError: unknown host b.example", None),
        "http://x@a.example/ok": (
            "ValueError: a user name in a URL hides its host",
            None,
        ),
        "": ("ValueError: not an http or https URL", None),
    }
    fetcher = HttpFetcher(
        1e6, send=fake_send, resolve=lambda host: addresses.get(host, [])
    )
    result_df = fetch(_make_urls_df(spark, expected), fetcher).select(
        "url", "error", "body"
    )
    assert_rows(result_df, [(url, *outcome) for url, outcome in expected.items()])


def test_per_host_rate_limit_is_enforced_across_tasks(spark):
    fetcher = HttpFetcher(
        requests_per_second=20,
        lanes_per_host=4,
        send=lambda url, timeout, max_bytes: (200, None, str(time.time()).encode()),
        resolve=lambda host: [PUBLIC_ADDRESS],
    )
    responses = fetcher(
        _make_urls_df(spark, [f"http://a.example/{n}" for n in range(44)])
    ).collect()
    request_times = [float(row.body) for row in responses]
    assert max(request_times) - min(request_times) >= 0.95 * (44 - 4) / 20


def test_redirects_respect_target_host_rate_limit(spark):
    def fake_send(url, timeout, max_bytes):
        if "//cdn." in url:
            return 200, None, str(time.time()).encode()
        return 302, "http://cdn.example/picture", b""

    fetcher = HttpFetcher(
        20, lanes_per_host=4, send=fake_send, resolve=lambda host: [PUBLIC_ADDRESS]
    )
    responses = fetcher(
        _make_urls_df(spark, [f"http://host{n}.example/" for n in range(44)])
    ).collect()
    request_times = [float(row.body) for row in responses]
    assert max(request_times) - min(request_times) >= 0.95 * (44 - 4) / 20


def test_live_download_covers_every_media_url(spark, sample_dir):
    fetcher = HttpFetcher(
        1e6,
        send=lambda url, *_: (200, None, url.encode()),
        resolve=lambda host: [PUBLIC_ADDRESS],
    )
    result_df = fetch_images_live(spark, sample_dir, fetcher)
    assert_matches_sql(
        result_df.select("url", "n_posts"), STORED_MEDIA_URLS, sample_dir
    )
    assert_rows(result_df.filter("NOT body_md5 <=> md5(nullif(url, ''))"), [])


@pytest.fixture
def answer_with(monkeypatch):
    """Patch urllib to parse the given bytes as the response without opening a connection."""

    def stub_response(raw_response: bytes):
        def fake_http_open(handler, http_request):
            response = HTTPResponse(
                SimpleNamespace(makefile=lambda mode: io.BytesIO(raw_response))
            )
            response.begin()
            return response

        monkeypatch.setattr(request.HTTPHandler, "http_open", fake_http_open)

    return stub_response


def test_send_request_does_not_follow_redirects(answer_with):
    answer_with(b"HTTP/1.1 302 Found\r\nLocation: /b\r\nContent-Length: 2\r\n\r\nhi")
    assert send_request("http://a.example/é a", 5, 10) == (302, "/b", b"hi")


def test_oversized_and_truncated_bodies_are_errors(answer_with):
    answer_with(b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n12345")
    assert send_request("http://a.example/", 5, 4) == (200, None, None)
    with pytest.raises(HTTPException, match="early"):
        send_request("http://a.example/", 5, 100)


def test_large_body_is_accepted_by_default(answer_with):
    answer_with(b"HTTP/1.1 200 OK\r\n\r\n" + bytes(40 << 20))
    assert (
        len(send_request("http://a.example/", 5, HttpFetcher().max_bytes)[2])
        == 40 << 20
    )
