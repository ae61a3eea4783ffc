"""Write pages to WARC files, deduplicating payloads with revisit records."""

from collections.abc import Iterator
from datetime import UTC, datetime
from gzip import GzipFile
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.support import files
from starloom.llm.support.columns import null_to_empty
from starloom.llm.support.tables import store
from starloom.llm.support.tasks import rebatch, ship_package
from starloom.llm.warc.records import RECORD_END, format_header
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.storage.location import Location

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30

# The WARC 1.1 profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a WARC record for each row of `page_id`, `url` and `html`, and return the file URIs as `archive`.

    Each file is a single gzip stream holding about `archive_bytes` of uncompressed records. Among pages with
    identical payloads of at least `MIN_REVISIT_BYTES`, the lowest page ID is written as a response and the rest as
    revisits. Rows that duplicate that ID or have a null ID are also written as responses. Null HTML becomes an
    empty payload, a null URL becomes `about:blank`, and empty input produces no files. A task that runs twice
    leaves an orphan file, so use the returned URIs instead of listing the directory.
    """
    location = Location(pages.sparkSession, output_dir)
    location.make_folder()
    output_uri = location.uri()
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _record(date, **page)
            for batch in rebatch(batches, "payload")
            for page in batch.to_pylist()
        )
        for first_record in records:
            archive = f"{output_uri}/pages-{uuid4().hex}.warc.gz"
            with files.create_file(archive) as file, GzipFile(
                "", "wb", 1, file, mtime=0
            ) as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    if stream.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [archive]})

    ship_package(pages.sparkSession)
    return store(
        _with_original_page_ids(pages).mapInArrow(write_partition, "archive string")
    )


def _with_original_page_ids(pages: DataFrame) -> DataFrame:
    """Return the pages with `payload`, its `digest` and, for revisits, the `original` page ID."""
    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    by_digest = payloads.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy(
        "digest"
    )
    duplicates = store(
        by_digest.agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = lookup_join(
        payloads, broadcast_if_small(duplicates, duplicates.count()), ["digest"], "left"
    )
    return joined.withColumn(
        "original", F.when(F.col("original") < F.col("page_id"), F.col("original"))
    )


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: int | None,
) -> bytes:
    def format_record_id(record_page_id: int | None) -> str:
        return (
            f"<{uuid5(NAMESPACE_URL, f'{date}/{record_page_id}/{digest.hex()}').urn}>"
        )

    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = format_header("HTTP/1.1 200 OK", http_fields) + (
        payload if original is None else b""
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"], fields["Refers-To-Page-ID"] = (
            format_record_id(original),
            original,
        )
    return format_header("WARC/1.1", fields) + block + RECORD_END
