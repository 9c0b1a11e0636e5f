"""Tests for HTTP fetching, using fake transports and URLs instead of the network."""

import io
import os
import urllib.error
import urllib.request
import urllib.response

import pyarrow.parquet as pq
import pytest

from lodgewind.operators.columns import literal_table
from lodgewind.plans.download import (
    download_and_ingest,
    download_listings,
    download_weather,
)
from lodgewind.plans.queries import ingest_run
from lodgewind.sources.catalog import store
from lodgewind.sources.fetch import (
    LANDING_OPTIONS,
    fetch,
    summarise_fetch_status,
    http_transport,
)
from tests.builders import (
    JUNE,
    POINT,
    make_csv_text,
    make_input_df,
    make_listing_file,
    make_weather_response,
)
from tests.compare import assert_rows_equal

REQUEST = {"url": "https://rentals.example/a.csv.gz", "timeout_s": 7}


def test_fetch_sends_each_request_once_and_isolates_failures(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def transport(request):
        with call_log_path.open("a") as log:
            log.write(f"{request['url']}\n")
        errors = {"slow": TimeoutError, "down": ConnectionResetError, "odd": KeyError}
        if request["url"] in errors:
            raise errors[request["url"]]
        return {"fine": (200, b"abc"), "empty": (204, b""), "gone": (404, b"sorry")}[
            request["url"]
        ]

    expected = [
        *[("fine", "ok", 3), ("empty", "ok", 0), ("gone", "error", None)],
        *[
            ("slow", "timeout", None),
            ("down", "connection", None),
            ("odd", "error", None),
        ],
    ]
    manifest = literal_table(
        spark, [(url, 5) for url, *_ in expected], "url string, timeout_s int"
    )
    landing_df = store(fetch(manifest, ["url"], transport), str(tmp_path / "landing"))
    assert_rows_equal(
        summarise_fetch_status(landing_df, ["url"]).drop("sha256"), expected
    )
    assert sorted(call_log_path.read_text().split()) == sorted(
        url for url, *_ in expected
    )


def test_landing_options_respect_row_group_size_for_large_bodies(spark, tmp_path):
    responses = fetch(
        spark.range(12), ["id"], lambda _: (200, os.urandom(1 << 20)), tasks=1
    )
    store(
        responses,
        str(tmp_path / "landing"),
        **LANDING_OPTIONS,
        **{"parquet.block.size": 4 << 20},
    )
    (file,) = (tmp_path / "landing").glob("*.parquet")
    assert pq.ParquetFile(file).num_row_groups >= 3


def test_http_transport_forwards_timeout_and_returns_status_and_body(monkeypatch):
    def fake_urlopen(url, timeout):
        return urllib.response.addinfourl(
            io.BytesIO(f"{timeout}".encode()), {}, url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_transport(REQUEST) == (200, b"7")
    with pytest.raises(ValueError, match="only http"):
        http_transport({**REQUEST, "url": "file:///a.csv.gz"})


def test_http_transport_classifies_failures(monkeypatch):
    def send_with_error(error):
        def fake_urlopen(url, timeout):
            raise error

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return http_transport(REQUEST)

    http_error = urllib.error.HTTPError(REQUEST["url"], 503, "busy", {}, None)
    assert send_with_error(http_error) == (503, None)
    with pytest.raises(TimeoutError):
        send_with_error(urllib.error.URLError(TimeoutError()))
    with pytest.raises(ConnectionError):
        send_with_error(urllib.error.URLError("no such host"))


def test_downloads_append_to_ingest_input_tables(spark, tmp_path):
    bodies_by_timeout = {
        30: make_weather_response(1, {"time": ["2025-06-25"]})["body"].encode(),
        120: make_listing_file(1, make_csv_text([{"id": "1"}, {"id": "2"}]))["body"],
    }

    def transport(request):
        return 200, bodies_by_timeout[request["timeout_s"]]

    landing_dir = str(tmp_path)
    market = {"market_id": 4, **POINT, "start_date": JUNE, "end_date": JUNE}
    markets = make_input_df(spark, "markets", [market])
    snapshots = literal_table(
        spark,
        [(4, JUNE, REQUEST["url"])],
        "market_id bigint, snapshot_date date, url string",
    )
    download_weather(markets, "https://weather.example", landing_dir, transport)
    (first,) = download_listings(snapshots, landing_dir, transport).collect()
    (second,) = download_listings(snapshots, landing_dir, transport).collect()
    assert second.file_id > first.file_id
    assert_rows_equal(
        ingest_run(spark, landing_dir).select(
            "kind", "market_id", "status", "rows_loaded"
        ),
        [("weather", 4, "ok", 1), ("listings", 4, "ok", 2), ("listings", 4, "ok", 2)],
    )

    export_dir = str(tmp_path / "exports")
    run_outcomes = download_and_ingest(
        markets,
        snapshots,
        "https://weather.example",
        landing_dir,
        export_dir,
        transport,
    )
    assert_rows_equal(
        run_outcomes.select("kind", "rows_loaded"), [("weather", 1), ("listings", 2)]
    )
