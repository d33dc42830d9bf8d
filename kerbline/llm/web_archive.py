"""Write crawled pages to WARC archives with payload deduplication, and read them back."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.warc_source import read_warc, write_warc
from kerbline.scratch import materialize
from kerbline.toolkit.joins import prepare_for_skew_join, materialize_lookup

_PAGE_HEADER_SCHEMA = "warc_page_id long, warc_target_uri string, warc_type string"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The radix-32 alphabet that conv() emits, and the RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest in base32, as used by WARC. Ten hex digits map to eight in base32."""

    def hex_to_base32hex(digest: Column) -> Column:
        groups = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        return F.concat(*(F.lpad(group, 8, "0") for group in groups))

    digits = F.transform(F.array(F.sha1(payload)), hex_to_base32hex)[0]
    return F.translate(digits, _BASE32HEX_DIGITS, _BASE32_DIGITS)


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row, with a UTF-8 HTML payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as the response, and the others as revisit records that refer to it.

    Null HTML becomes an empty payload, and a null URL is omitted. A page with a null id is always
    a response. Rows with the same id and payload produce duplicate records. Other columns are
    ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Deduplicate on SHA-256. WARC readers expect a SHA-1 digest, but it is not collision-resistant.
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
    )
    is_revisit = F.col("page_id") != F.col("original")
    records = pages.join(
        materialize_lookup(originals.drop("last")), "content", "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        _derive_record_id("page_id").alias("warc_record_id"),
        F.make_valid_utf8("url").alias("warc_target_uri"),
        F.col("page_id").alias("warc_page_id"),
        F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))).alias(
            "warc_payload_digest"
        ),
        F.when(is_revisit, _derive_record_id("original")).alias("warc_refers_to"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("warc_profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).alias(
            "http_headers"
        ),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``payload`` and ``refers_to``.

    Revisit records resolve to the payload and id of their response, or to nulls if it is missing.
    """

    def read_records(record_type: str, *extra_fields: str) -> DataFrame:
        schema = ", ".join([_PAGE_HEADER_SCHEMA, *extra_fields])
        return read_warc(
            spark, path, F.col("warc_type") == record_type, schema
        ).withColumnsRenamed(
            {
                "warc_page_id": "page_id",
                "warc_target_uri": "url",
                "warc_type": "record_type",
            }
        )

    responses = read_records("response", "payload binary", "warc_record_id string")
    revisits = read_records("revisit", "warc_refers_to string")
    revisits = materialize(
        revisits.withColumnRenamed("warc_refers_to", "warc_record_id")
    )
    referenced_ids = materialize_lookup(revisits.select("warc_record_id").distinct())
    originals = (
        responses.join(referenced_ids, "warc_record_id", "left_semi")
        .select("warc_record_id", "payload", F.col("page_id").alias("refers_to"))
        .dropDuplicates(["warc_record_id"])
    )
    resolved = revisits.join(
        prepare_for_skew_join(originals).hint("merge"), "warc_record_id", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop(
        "warc_record_id"
    )


def _derive_record_id(page_id_col: str) -> Column:
    """Derive a name-based UUID from a page's id and content hash, so revisits can recompute it."""
    digest = F.md5(F.concat_ws(":", page_id_col, "content"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
