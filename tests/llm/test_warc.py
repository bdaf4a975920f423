"""Tests for WARC archives: round trips, on-disk layout and failure handling."""

import gzip
import re
from hashlib import sha256

import pytest

from feetrace.llm import queries
from feetrace.llm.warc import ArchiveConfig, read_warc, write_warc
from tests.compare import to_multiset
from tests.llm.corpus import generate_text

SMALL_LAYOUT = ArchiveConfig(shard_bytes=40_000, file_bytes=6_000)
PAGES = [
    (n, f"http://site{n * 7 % 31}.org/{n}", f"<p>{generate_text(n % 150, 40)}")
    for n in range(200)
]
# Synthetic edge cases, including payloads and URLs that resemble WARC record syntax.
EDGE_CASE_PAGES = [
    (301, None, None),
    (302, "", ""),
    (303, "http://é.org/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00🙂"),
    (304, "http://a.org/", "x" * 99),
    (305, "http://a.org/", "x" * 99),
    (307, "http://a.org/", "é" * 50),
    (306, "http://z.org/", "é" * 50),
    (306, "http://z.org/", "é" * 50),
    (None, "http://a.org/", "é" * 50),
    (308, "http://a.org/", "long " * 2_000_000),
    (None, None, None),
]


def test_round_trip_query_returns_metadata_for_every_page(spark, corpus):
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(
        PAGES + EDGE_CASE_PAGES, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        refers_to = first_id_by_payload.get(payload) if len(payload) >= 100 else None
        record_type = "response" if refers_to is None else "revisit"
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), record_type, refers_to)
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert to_multiset(
        queries.warc_round_trip(spark, corpus(pages=PAGES + EDGE_CASE_PAGES)).collect()
    ) == to_multiset(expected)


def test_round_trip_preserves_urls_and_payloads(spark, frame, tmp_path):
    write_warc(frame("pages", EDGE_CASE_PAGES), tmp_path / "an archive")
    records = read_warc(spark, tmp_path / "an archive").collect()
    payload_by_digest = {
        row.payload_digest: row.payload.decode()
        for row in records
        if row.payload is not None
    }
    actual = [
        (row.page_id, row.url, payload_by_digest[row.payload_digest]) for row in records
    ]
    assert to_multiset(actual) == to_multiset(
        (page_id, url, html or "") for page_id, url, html in EDGE_CASE_PAGES
    )


def test_files_are_sorted_rolled_over_and_independent_of_partitioning(frame, tmp_path):
    manifest = sorted(
        write_warc(frame("pages", PAGES), tmp_path / "a", SMALL_LAYOUT).collect()
    )
    second_manifest_df = write_warc(
        frame("pages", PAGES[::-1]).repartition(5), tmp_path / "b", SMALL_LAYOUT
    )
    assert sorted(second_manifest_df.collect()) == manifest
    assert len(manifest) > 2 * len({row.file[:10] for row in manifest}) > 6

    contents = [(tmp_path / "a" / row.file).read_bytes() for row in manifest]
    assert [(len(content), sha256(content).hexdigest()) for content in contents] == [
        row[1:3] for row in manifest
    ]
    assert max(map(len, contents)) < SMALL_LAYOUT.file_bytes + 1000
    text = gzip.decompress(b"".join(contents)).decode()
    assert re.findall(r"WARC-Target-URI: (\S+)", text) == sorted(
        url for _, url, _ in PAGES
    )
    record_ids, referenced_ids = (
        re.findall(rf"WARC-{name}: (\S+)", text) for name in ("Record-ID", "Refers-To")
    )
    assert (
        len(set(record_ids)) == len(PAGES) + len(manifest)
        and len(set(referenced_ids) & set(record_ids)) == 50
    )


def test_read_uses_latest_manifest_and_detects_corruption(spark, frame, tmp_path):
    write_warc(frame("pages", PAGES[:20]), tmp_path)
    (tmp_path / "_open" / "left-by-a-lost-executor").write_bytes(b"half a record")
    [entry] = write_warc(frame("pages", PAGES[:5]), tmp_path).collect()
    assert read_warc(spark, tmp_path).count() == 5

    warc_path = tmp_path / entry.file
    warc_path.write_bytes(
        gzip.compress(gzip.decompress(warc_path.read_bytes()).replace(b"<p>", b"<b>"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, tmp_path).collect()


def test_empty_input_returns_no_rows(spark, corpus):
    assert queries.warc_round_trip(spark, corpus()).collect() == []
