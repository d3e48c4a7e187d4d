"""Tests for byte-exact WARC round trips and capture index lookups."""

import gzip
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows, run_sql
from tokentide.definitions import load_sql
from tokentide.llm import queries
from tokentide.llm.archive.capture_index import url_key
from tokentide.llm.archive.warc import write_archive

# All pages are synthetic; one payload mimics a WARC record boundary.
LARGE, JUST_SMALL = "é" * 500, "x" * 999
PAGES = [
    *((i, f"http://site{i % 7}.example.org/{i}", f"page {i}") for i in range(100)),
    *((i, "https://www.example.com/hot", LARGE) for i in range(100, 160)),
    *((200 + i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(300, "http://example.com:8080/twice", JUST_SMALL)] * 2,
    (301, "http://example.community/a b\r\nWARC-Type: x", JUST_SMALL),
    (302, "http://日本.example/é", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (None, "", LARGE),
]


def create_pages_df(spark, pages):
    df = spark.createDataFrame(
        pages, "page_id long, url string, html string"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"1 AS {name}"
            for name in ("payload", "identity", "original", "prefix", "file")
        ),
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("archive") / "the web")
    return write_archive(
        create_pages_df(spark, PAGES),
        root,
        datetime(2026, 3, 1, tzinfo=UTC),
        block_lines=4,
    )


def test_sample_round_trip_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_same_rows(
        queries.warc_round_trip(spark, data_dir).toArrow(),
        run_sql(load_sql("archived_pages"), data_dir),
    )


def test_round_trip_preserves_all_pages(spark, archive):
    records = archive.with_payloads(
        archive.look_up(create_pages_df(spark, PAGES))
    ).collect()
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    assert Counter((row.page_id, row.payload) for row in records) == expected
    assert all(
        (len(row.payload), sha1(row.payload).hexdigest()) == row[5:7] for row in records
    )
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys([*range(100, 159), None], 159)
    assert archive.read_all().count() == len(PAGES)


def test_lookups_by_url_and_by_domain(spark, archive):
    def find_page_ids(lookup_fn, column, *values):
        return sorted(
            row.page_id
            for row in lookup_fn(
                spark.createDataFrame(zip(values), f"{column} string")
            ).collect()
        )

    assert find_page_ids(
        archive.look_up,
        "url",
        "HTTPS://Site1.Example.org:443/1#top",
        "http://site1.example.org/",
    ) == [1]
    assert find_page_ids(
        archive.look_up, "url", "example.com/hot", "http://example.com/hot"
    ) == list(range(100, 160))
    assert find_page_ids(archive.look_up_domains, "domain", "example.com") == [
        *range(100, 160),
        300,
        300,
    ]
    assert find_page_ids(
        archive.look_up_domains, "domain", "example.org", "site3.example.org"
    ) == list(range(100))


def test_records_are_well_formed_when_read_sequentially(archive):
    type_counts = Counter()
    for path in Path(archive.root, "warc").glob("*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                headers = dict(
                    line[:-2].decode().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                assert (
                    version == b"WARC/1.1\r\n"
                    and headers["WARC-Date"] == "2026-03-01T00:00:00Z"
                )
                assert (
                    headers["WARC-Record-ID"].startswith("<urn:uuid:")
                    and len(headers["WARC-Record-ID"]) == 47
                )
                assert file.read(int(headers["Content-Length"])).startswith(
                    b"HTTP/1.1 200 OK\r\n"
                )
                assert file.read(4) == b"\r\n\r\n"
                type_counts[headers["WARC-Type"]] += 1
    assert type_counts == {"response": len(PAGES) - 60, "revisit": 60}


def test_hot_key_can_span_index_files(spark, crowded, tmp_path):
    pages_df = create_pages_df(spark, PAGES)
    sharded_archive = write_archive(pages_df, str(tmp_path), block_lines=3)
    assert len(list(tmp_path.glob("index/blocks/*"))) > 3
    assert Counter(
        row.page_id for row in sharded_archive.look_up(pages_df).collect()
    ) == Counter(page[0] for page in PAGES)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_archive(create_pages_df(spark, []), str(tmp_path))
        .look_up(create_pages_df(spark, PAGES))
        .collect()
        == []
    )


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://www.News.example.org/a?b#c": "org,example,news)/a?b",
        "http://user@example.org:80": "org,example)/",
        "http://example.org:8080/x y": "org,example:8080)/x%20y",
        "example.org?q": "org,example)/?q",
        None: ")/",
    }
    assert (
        dict(
            spark.createDataFrame(zip(expected), "url string")
            .selectExpr("url", url_key("url"))
            .collect()
        )
        == expected
    )
