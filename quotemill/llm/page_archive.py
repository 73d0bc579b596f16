"""Archive a table of pages as WARC, deduplicating large payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.frames import text_or_empty
from quotemill.llm.warc import read_warc, write_warc
from quotemill.operators.skew import broadcast_if_small
from quotemill.session import materialize, materialize_as_parquet

MIN_REVISIT_BYTES = 1000
# WARC profile URI for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per page, with its UTF-8 HTML as payload and its id in ``Page-Id``.

    Identical payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the page with the
    highest id (nulls sort lowest) becomes a response record, and the rest become revisit records
    that reference it. Smaller payloads are always written as responses. Ties on page id are broken
    by record id, and fully duplicate rows produce duplicate records.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs
    are percent-encoded. Other columns are ignored. Empty input produces an empty directory.
    """
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        "page_id",
        _escape_newlines(F.coalesce("url", F.lit("about:blank"))).alias("uri"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    ).withColumn("record_id", _record_id("page_id", "uri", "digest"))
    originals = materialize_as_parquet(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("best"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("digest", F.col("best.record_id").alias("original")),
        "originals",
    )

    is_revisit = F.col("original") != F.col("record_id")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Page-Id": F.col("page_id").cast("string"),
    }
    http_header = F.format_string(HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    records = captures.join(broadcast_if_small(originals), "digest", "left").select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    write_warc(records, path)


def archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per archived page.

    Size and hex SHA-1 are computed from the stored payload rather than read from headers. A revisit
    takes both from the response it references, with that page's id in ``refers_to``. All three are
    null if the response is missing.
    """
    page_id = F.col("headers")["page-id"].try_cast("long").alias("page_id")
    record_type = F.col("record_type")
    payload_columns = [
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    ]
    responses = read_warc(spark, path, record_type == "response")
    responses = materialize_as_parquet(
        responses.select(page_id, *payload_columns, record_type, "record_id"),
        "responses",
    )
    originals = responses.dropDuplicates(["record_id"]).select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisits = read_warc(spark, path, record_type == "revisit", payloads=False)
    revisits = revisits.select(
        page_id, record_type, F.col("refers_to").alias("record_id")
    )
    # Both sides are materialized or plain scans, so AQE can split a skewed join key (a response
    # with many revisits).
    revisits = revisits.join(materialize(originals), "record_id", "left")
    return responses.unionByName(revisits, allowMissingColumns=True).drop("record_id")


def _escape_newlines(uri: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(uri, "\r", "%0D"), "\n", "%0A")


def _record_id(*columns: str) -> Column:
    """Build a deterministic name-based UUID, so task retries produce the same record ids."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(
        F.md5(F.concat_ws(" ", *columns)), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
