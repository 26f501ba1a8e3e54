"""Write web pages to WARC archives with payload deduplication, and read archives as DataFrames."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.functions.arrow import map_rows
from twotrack.llm.warc_records import encode_record
from twotrack.llm.warc_source import WarcDataSource
from twotrack.operators.lookups import join_sparse
from twotrack.runtime import materialize, ship_package

PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def read_warc(
    spark: SparkSession,
    location: str,
    where: Column | str | None = None,
    **options: object,
) -> DataFrame:
    """Read the WARC records matching ``where``. See ``WarcDataSource`` for the supported ``options``.

    Predicates comparing the record type, other header columns or ``file`` to literals are pushed down, so the reader
    skips the blocks of non-matching records. To allow this, filter pushdown for Python data sources is enabled on the
    session. A folder with no archives yields an empty DataFrame; a missing location raises an error.
    """
    ship_package(spark.sparkContext)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    records = (
        spark.read.format(WarcDataSource.name())
        .options(**options)
        .load(storage.qualify_path(location))
    )
    filtered = records if where is None else records.filter(where)
    # Spark reuses one reader for all queries on a loaded source, so pushed filters would leak between queries.
    # Filters on a generator's output can't be pushed below it, so ``inline`` ensures only ``where`` is pushed down.
    return filtered.select(F.inline(F.array(F.struct("*"))))


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to a new or empty ``folder`` and return each ``file`` with its ``n_records``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among pages with identical payloads, the one
    with the highest ID is written as a response and the rest as revisits that reference it and omit the payload.
    Null IDs sort lowest; rows tied for the highest ID are all responses and share a record ID. Whitespace in URLs is
    percent-encoded, and null URLs are written as 'about:blank'. Records are dated ``captured_at`` (default: now).

    Each task writes one file, which becomes visible only when complete and is overwritten on retry. Only pages with
    duplicate payloads are shuffled.
    """
    if storage.list_children(folder):
        raise FileExistsError(f"{folder} is not empty.")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("sha256", F.sha2("payload", 256))
    groups = payloads.groupBy("sha256").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("n_pages")
    )
    duplicates = materialize(
        groups.filter("n_pages > 1").drop("n_pages"), "repeated-payloads"
    )

    with storage.publishing(folder) as target:

        def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
            if (first_row := next(rows, None)) is None:
                return
            file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            n_records = 0
            with target.create(file_name) as file:
                for row in chain([first_row], rows):
                    file.write(_encode_page_record(date=date, **row))
                    n_records += 1
            yield {
                "file": storage.join(target.folder, file_name),
                "n_records": n_records,
            }

        files = map_rows(
            join_sparse(payloads, duplicates, "sha256"),
            write_partition,
            "file string, n_records long",
        )
        return materialize(files, "archives")


def _encode_page_record(
    page_id: int | None,
    url: str | None,
    payload: memoryview,
    sha256: str,
    response_id: int | None,
    date: str,
) -> bytes:
    def make_record_id(source_page_id: int | None) -> str:
        return (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_page_id}/{sha256}')}>"
        )

    is_revisit = response_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(response_id) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def list_archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """List archived pages as ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    The length and digest (base32 SHA-1) are computed from the stored payload. A revisit inherits both from its
    response, whose page ID is in ``refers_to``. All three are null if that response isn't in ``location``.
    """
    page_id = (
        F.try_element_at("headers", F.lit(PAGE_ID_FIELD.lower()))
        .try_cast("long")
        .alias("page_id")
    )
    payload_stats = read_warc(spark, location, "record_type = 'response'").select(
        page_id,
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
        "record_id",
    )
    responses = materialize(payload_stats, "responses")
    targets = responses.dropDuplicates(["record_id"]).withColumnRenamed(
        "page_id", "refers_to"
    )
    revisits = read_warc(
        spark, location, "record_type = 'revisit'", payload=False
    ).select(page_id, F.col("refers_to").alias("record_id"), "record_type")
    # Materialize the right side so Spark can split skewed partitions when one response has many revisits.
    resolved = revisits.join(materialize(targets, "targets"), "record_id", "left")
    pages = resolved.unionByName(
        responses.withColumn("record_type", F.lit("response")), allowMissingColumns=True
    )
    return pages.select(
        "page_id",
        "payload_bytes",
        _base32("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _base32(sha1_column: str) -> Column:
    """Convert a hex SHA-1 column to RFC 4648 base32, mapping every ten hex digits to eight base32 digits."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_column, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
