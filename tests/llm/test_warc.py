"""Tests that WARC archives round-trip exactly and filtered or pruned payloads are never decoded."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbline.llm.warc_records import CorruptArchiveError, encode_record, read_records
from kerbline.llm.warc_source import HEADER_SCHEMA, read_warc, write_warc
from kerbline.llm.web_archive import archive_pages, read_pages
from tests.llm.samples import table
from tests.support import make_df

PAGES_SCHEMA = "page_id long, url string, html string"
RANDOM_BYTES = random.Random(0).randbytes(50_000)


def make_warc_record(warc_type, block, compress=False):
    return encode_record({"WARC-Type": warc_type}, block, compress)


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    # Synthetic data: a page and a URL that contain WARC record syntax.
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né𝄞\x00"
    long_html = "<p>long</p>" * 300_000
    pages = [
        (5, "http://a/", warc_like_html),
        (2, "http://b/\r\nWARC-Type: x", warc_like_html),
        (7, None, warc_like_html),
    ]
    pages += [
        (2, "http://c/", warc_like_html),
        (None, "http://d/", warc_like_html),
        (8, "http://é/", long_html),
    ]
    pages += [(3, "http://e/", None), (4, "http://f/", ""), (9, "http://g/", long_html)]
    archive_dir = tmp_path / "a folder"

    archive_pages(
        table(spark, pages, PAGES_SCHEMA), str(archive_dir), min_revisit_bytes=1
    )

    actual = read_pages(spark, str(archive_dir)).collect()
    urls = [url and url.replace("\r\n", "%0D%0A") for _, url, _ in pages]
    expected = [(n, url, html or "") for (n, _, html), url in zip(pages, urls)]
    assert Counter((r.page_id, r.url, r.payload.decode()) for r in actual) == Counter(
        expected
    )
    revisits = {r.page_id: r.refers_to for r in actual if r.record_type == "revisit"}
    assert revisits == {5: 2, 7: 2, 9: 8}
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.iterdir()
    )
    assert decompressed.count(long_html.encode()) == 1
    assert (
        decompressed.count(
            b"sha1:" + base64.b32encode(hashlib.sha1(long_html.encode()).digest())
        )
        == 2
    )


def test_empty_table(spark, tmp_path):
    archive_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert read_pages(spark, str(tmp_path / "new")).collect() == []


def test_filter_pushdown_and_column_pruning_skip_corrupt_payload(spark, tmp_path):
    # Deliberately corrupt the payload so that decoding it fails checksum validation.
    corrupt_record = make_warc_record("resource", RANDOM_BYTES, compress=True)
    corrupt_record = corrupt_record[:-2_000] + bytes(1_000) + corrupt_record[-1_000:]
    (tmp_path / "one.warc.gz").write_bytes(
        corrupt_record + make_warc_record("response", b"fine", compress=True)
    )

    responses_df = read_warc(spark, str(tmp_path), "warc_type = 'response'")

    assert [row.payload for row in responses_df.collect()] == [b"fine"]
    assert read_warc(spark, str(tmp_path), schema=HEADER_SCHEMA).count() == 2
    with pytest.raises(PySparkException, match="one.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_pushed_filters_match_spark_semantics(spark, tmp_path):
    rows = [
        ("response", "http://a.org/x", b"1"),
        ("request", "https://b.com/y", b"12345"),
    ]
    rows += [("warcinfo", None, None), ("response", "https://b.com/x", b"123")]
    input_df = make_df(
        spark, "warc_type string, warc_target_uri string, payload binary", rows
    )
    write_warc(input_df.repartition(4), str(tmp_path), compress=False)
    unfiltered_df = read_warc(spark, str(tmp_path))
    in_memory_df = spark.createDataFrame(unfiltered_df.toArrow())

    assert unfiltered_df.select(F.spark_partition_id()).distinct().count() > 1
    for condition in (
        "warc_target_uri != 'http://a.org/x'",
        "warc_type IN ('request', 'warcinfo') AND warc_target_uri IS NULL",
        "warc_target_uri LIKE 'https:%' AND warc_target_uri NOT LIKE '%/y' AND content_length > 2",
        "content_length <= 1 OR length(payload) = 5",
    ):
        actual = read_warc(spark, str(tmp_path), condition).collect()
        assert actual and Counter(actual) == Counter(
            in_memory_df.filter(condition).collect()
        )


def test_filters_do_not_leak_between_queries(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(
        make_warc_record("request", b"") + make_warc_record("response", b"")
    )
    records_df = read_warc(spark, str(tmp_path))
    requests_df, responses_df = (
        records_df.filter(F.col("warc_type") == t) for t in ("request", "response")
    )

    assert requests_df.count() == 1
    assert records_df.count() == 2
    assert {row.warc_type for row in requests_df.union(responses_df).collect()} == {
        "request",
        "response",
    }


@pytest.mark.parametrize(
    "pack", [b"".join, lambda records: b"".join(map(gzip.compress, records))]
)
def test_reads_third_party_archives(pack):
    folded_header_record = b"WARC/1.0\nwarc-type: metadata\nNote: one\n two\nNote: 3\nContent-Length: 2\n\nhi\n\n"
    file = io.BytesIO(
        pack([make_warc_record("request", RANDOM_BYTES), folded_header_record])
    )
    actual = [
        (h["note"], read())
        for h, read in read_records(file)
        if h["warc-type"] != "request"
    ]
    assert actual == [("one two, 3", b"hi")]


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize("kept", [30, 20_000])
def test_truncated_file_raises_error(compress, kept):
    with pytest.raises(CorruptArchiveError):
        list(
            read_records(
                io.BytesIO(make_warc_record("response", RANDOM_BYTES, compress)[:kept])
            )
        )
