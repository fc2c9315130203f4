"""Tests for downloading files to the landing zone. Sites, pages and files are synthetic; no test uses the network."""

import io
import logging
import os
from collections import Counter
from urllib.error import HTTPError

import pytest

from tests.support import (
    make_capture,
    make_feed,
    make_file,
    make_return,
    add_rows,
    parse_utc_timestamp,
    month,
    make_monthly_csv,
    to_sorted_rows,
    make_year_link,
)
from wardflow.plans.acquire.coverage import COVERAGE, FILES_WITHOUT_PERIOD
from wardflow.plans.acquire.download import (
    DOWNLOAD_COUNTS,
    FEEDS_WITHOUT_YEARS,
    download,
    download_new_files,
)
from wardflow.plans.acquire.file_index import FILE_INDEX
from wardflow.plans.ingest.load import report_file_loads
from wardflow.plans.model.refresh import update_warehouse_from_sites
from wardflow.plans.model.staging import STAGED
from wardflow.sources.http_client import NO_RESPONSE_STATUS, HttpClient
from wardflow.sources.sites import LiveSiteSource
from wardflow.sources.tables import read_table

SITE_URL = "https://stats.example/ae/"
INDEX_HTML = (
    f'<a href="{make_year_link(2020)}"></a><a href="{make_year_link(2021)}"></a>'
)
APRIL_CSV = "\ufeff" + make_monthly_csv(make_return("É", 0)).replace("\n", "\r\n")


def _make_site(data_dir, feeds: list[dict], files: dict[str, str | None]) -> str:
    """Write site captures where each feed's 2020 page links to ``files``. Files with ``None`` content return 404."""
    links = "".join(f'<a href="../{name}">' for name in files)
    pages, responses = [], []
    for feed in feeds:
        feed_kwargs = {"feed_id": feed["feed_id"]}
        pages += [
            make_capture(SITE_URL, INDEX_HTML, **feed_kwargs),
            make_capture(SITE_URL + make_year_link(2020), links, **feed_kwargs),
        ]
        for name, text in files.items():
            responses.append(
                make_capture(
                    SITE_URL + name,
                    text,
                    http_status=404 if text is None else 200,
                    **feed_kwargs,
                )
            )
    return add_rows(
        data_dir, feeds=feeds, site_pages=pages, site_files=responses, landed_files=[]
    )


def _read_files(root) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def _make_fake_opener(responses: dict[str, list], request_counts: Counter):
    """Return a fake URL opener that replays each URL's responses in order: a body, an HTTP status or an exception."""

    def open_url(url: str, timeout: float):
        result = responses.get(url, [404])[request_counts[url]]
        request_counts[url] += 1
        if not isinstance(result, bytes):
            raise (
                HTTPError(url, result, "", None, None)
                if isinstance(result, int)
                else result
            )
        response = io.BytesIO(result)
        response.status = 200
        return response

    return open_url


def test_download_preserves_content_writes_audit_tables_and_skips_landed_files(
    spark, tmp_path, warehouse, caplog
):
    files = {"april 1%.csv": APRIL_CSV, "note.csv": "no rows", "gone.csv": None}
    feeds = [
        make_feed(1, from_year=2020),
        make_feed(2, index_url="https://silent.example/"),
    ]
    data_dir = _make_site(tmp_path / "data", feeds, files)
    landing_root = tmp_path / "raw data"
    with caplog.at_level(logging.INFO, "wardflow"):
        download_new_files(spark, data_dir, warehouse, landing_root=str(landing_root))

    assert _read_files(landing_root) == {
        "feed_1/april 1%.csv": APRIL_CSV.encode(),
        "feed_1/note.csv": b"no rows",
    }
    assert to_sorted_rows(warehouse.read(DOWNLOAD_COUNTS)) == [(1, 2020, 2, 1)]
    assert to_sorted_rows(warehouse.read(FILES_WITHOUT_PERIOD)) == [(1, "note.csv")]
    assert to_sorted_rows(warehouse.read(FEEDS_WITHOUT_YEARS)) == [
        (2, "https://silent.example/")
    ]
    assert "Feed 1 has 0 files for May 2020." in caplog.messages

    rerun_df = download_new_files(
        spark, data_dir, warehouse, landing_root=str(landing_root)
    )
    assert to_sorted_rows(rerun_df, "file_name", "outcome") == [("gone.csv", "failed")]
    assert to_sorted_rows(
        warehouse.read(COVERAGE).where("status = 'ok'"), "period_date"
    ) == [(month(0),)]


def test_arguments_override_feed_config_and_path_traversal_is_prevented(
    spark, tmp_path, warehouse
):
    feeds = [make_feed(1, folder="../outside"), make_feed(2, from_year=2020)]
    data_dir = _make_site(tmp_path / "data", feeds, {"april.csv": APRIL_CSV})
    landing_root = tmp_path / "landing"
    outcomes_df = download_new_files(
        spark,
        data_dir,
        warehouse,
        from_year=2020,
        folder="../outside",
        landing_root=str(landing_root),
    )
    assert to_sorted_rows(outcomes_df, "feed_id", "outcome") == [(1, "downloaded")]
    assert list(_read_files(landing_root)) == ["%2E.%2Foutside/april.csv"]

    download_new_files(
        spark, data_dir, warehouse, folder="feed_2", landing_root=str(landing_root)
    )
    assert to_sorted_rows(warehouse.read(FILE_INDEX), "feed_id", "period_date") == [
        (1, month(0)),
        (2, month(0)),
    ]


def test_files_with_special_names_are_downloaded_once_and_loaded(
    spark, tmp_path, warehouse
):
    names = ["_a.csv", ".a.csv", "a:b.csv", "x" * 300 + ".csv"]
    files = {
        name: make_monthly_csv(make_return("A", period))
        for period, name in enumerate(names)
    } | {"empty.csv": ""}
    feed = make_feed(1, folder="_feed", from_year=2020)
    data_dir = _make_site(tmp_path / "data", [feed], files)
    landing_root = tmp_path / "landing"
    outcomes_df = download_new_files(
        spark, data_dir, warehouse, landing_root=str(landing_root)
    )
    assert to_sorted_rows(outcomes_df, "file_name", "outcome") == [
        (name, "downloaded") for name in sorted(files)
    ]
    loads_df = report_file_loads(spark, None, csv_folder=str(landing_root / "_feed"))
    assert dict(to_sorted_rows(loads_df, "file_name", "loaded")) == dict.fromkeys(
        names, 1
    ) | {"empty.csv": 0}

    def assert_rerun_skips_downloads(target: str) -> None:
        target_warehouse = warehouse.for_target(target)
        assert download_new_files(
            spark, data_dir, target_warehouse, landing_root=str(landing_root)
        ).isEmpty()
        assert target_warehouse.read(COVERAGE).where("status = 'ok'").count() == len(
            names
        )

    assert_rerun_skips_downloads("prod")
    # Truncate an indexed file but preserve its mtime: its month would be lost if the file were read again.
    indexed_file = landing_root / "_feed" / "_a.csv"
    landed_at = indexed_file.stat().st_mtime_ns
    indexed_file.write_text("")
    os.utime(indexed_file, ns=(landed_at, landed_at))
    assert_rerun_skips_downloads("dev")


def test_monthly_update_loads_existing_and_new_files_once(spark, tmp_path, warehouse):
    files = {
        "april.csv": APRIL_CSV,
        "may.csv": make_monthly_csv(
            make_return("WAKES", 1, admissions=3), make_return("IDLE", 1, attendances=0)
        ),
        "april again.csv": make_monthly_csv(make_return("IDLE", 0, attendances=0)),
        "june.CSV": make_monthly_csv(make_return("A", 2)),
        "gone.csv": None,
    }
    _make_site(tmp_path / "data", [make_feed(1, from_year=2020)], files)
    landed_file = make_file(
        make_monthly_csv(make_return("WAKES", 0, attendances=0, admissions=7)),
        "april.csv",
    )
    data_dir = add_rows(tmp_path / "data", landed_files=[landed_file])
    for new_count in (1, 0):
        assert to_sorted_rows(
            update_warehouse_from_sites(spark, data_dir, warehouse)
        ) == [
            (1, month(0), 2, new_count, 2, new_count, 1, 7),
            (1, month(1), 1, new_count, 2, 2 * new_count, 1, 3),
        ]
    assert set(to_sorted_rows(warehouse.read(STAGED), "landed_at")) == {
        (landed_file["landed_at"],),
        (parse_utc_timestamp("2026-01-01"),),
    }


def test_live_download_preserves_non_utf8_bytes(spark, tmp_path, warehouse):
    body = make_monthly_csv(make_return("É", 12)).encode("latin-1")
    responses = {
        SITE_URL: [INDEX_HTML.encode()],
        SITE_URL
        + make_year_link(2021): [
            503,
            b'<a href="/April 2021.csv"><a href="/gone.csv">',
        ],
        "https://stats.example/April%202021.csv": [body],
    }
    feeds_df = read_table(
        spark, add_rows(tmp_path / "data", feeds=[make_feed(1)]), "feeds"
    )
    site_source = LiveSiteSource(
        HttpClient(pauses=(0, 0), open_url=_make_fake_opener(responses, Counter()))
    )
    outcomes_df = download(feeds_df, site_source, warehouse, str(tmp_path / "landing"))

    assert to_sorted_rows(outcomes_df, "file_name", "outcome") == [
        ("April 2021.csv", "downloaded"),
        ("gone.csv", "failed"),
    ]
    assert _read_files(tmp_path / "landing") == {"feed_1/April 2021.csv": body}
    assert to_sorted_rows(
        warehouse.read(COVERAGE).where("status = 'ok'"), "period_date"
    ) == [(month(12),)]


@pytest.mark.parametrize(
    ("url", "answers", "result", "requests"),
    [
        (SITE_URL, [TimeoutError(), 429, b"body"], (200, b"body"), 3),
        (SITE_URL, [500, 502, 503, b"body"], (503, None), 3),
        (SITE_URL, [404, b"body"], (404, None), 1),
        ("file:///somewhere/private.csv", [b"body"], (NO_RESPONSE_STATUS, None), 0),
    ],
)
def test_retries_only_transient_failures(url, answers, result, requests):
    request_counts = Counter()
    assert (
        HttpClient(
            pauses=(0, 0), open_url=_make_fake_opener({url: answers}, request_counts)
        ).get(url)
        == result
    )
    assert request_counts[url] == requests
