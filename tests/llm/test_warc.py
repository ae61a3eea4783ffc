"""Tests for WARC reading, writing and normalisation. All records, including corrupt ones, are synthetic."""

import gzip
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from starloom.llm.queries import archived_pages
from starloom.llm.warc.normaliser import normalise_archives, read_index
from starloom.llm.warc.reader import read_records
from starloom.llm.warc.writer import write_archives
from starloom.specification import get_specification
from tests.llm.texts import with_conflicting_columns
from tests.support.rows import assert_rows, make_df
from tests.support.sql import assert_matches_sql


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:{record_id}\r\nContent-Length: {len(block)}"
    return b"\r\n\r\n".join([header.encode(), block, b""])


BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n",
    bytes(range(256)) * 10_000,
    b"last",
]
RECORDS = [make_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)]
STREAM = b"".join(RECORDS)


@pytest.fixture
def normalise(spark, tmp_path):
    def write_and_normalise(content):
        (tmp_path / "a crawl.warc.gz").write_bytes(content)
        uri = (tmp_path / "a crawl.warc.gz").as_uri()
        return normalise_archives(
            make_df(spark, "archive string", [(uri,), (uri,), (None,)]),
            tmp_path / "seek able",
        )

    return write_and_normalise


@pytest.mark.parametrize(
    "members", [[STREAM], [STREAM[:30], STREAM[30:]]], ids=["monolithic", "misaligned"]
)
def test_each_record_is_written_as_gzip_member_at_indexed_offset(
    spark, tmp_path, normalise, members
):
    assert normalise(b"".join(map(gzip.compress, members))).count() == 1
    index_df = read_index(spark, tmp_path / "seek able")
    (archive,) = (path.read_bytes() for path in (tmp_path / "seek able").glob("*.gz"))
    entries = index_df.orderBy("offset").collect()
    assert [
        gzip.decompress(archive[entry.offset : entry.offset + entry.length])
        for entry in entries
    ] == RECORDS
    assert gzip.decompress(archive) == STREAM
    assert [
        row.payload for row in read_records(index_df.filter("url = 'urn:1'")).collect()
    ] == [BLOCKS[1]]


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(STREAM)[:-40],
        *map(gzip.compress, [STREAM[:-7], STREAM[:20], b"<html>"]),
        STREAM,
    ],
    ids=["cut_stream", "cut_block", "cut_header", "no_archive", "no_gzip"],
)
def test_corrupt_archive_is_named_in_error_and_not_published(
    spark, tmp_path, normalise, content
):
    with pytest.raises(PythonException, match="a crawl.warc.gz is damaged"):
        normalise(content)
    assert read_index(spark, tmp_path / "seek able").count() == 0


def test_rerun_skips_already_normalised_archives(spark, tmp_path, normalise):
    normalise(gzip.compress(STREAM))
    normalise(b"not read again")
    assert read_index(spark, tmp_path / "seek able").count() == len(RECORDS)


def test_duplicate_payloads_become_revisit_records_across_files(spark, tmp_path):
    large, small = "é" * 50, "x" * 99
    rows = [
        (2, "http://a.example/ü\r\nX: y", large),
        (1, None, large),
        (1, None, large),
        (None, "", large),
    ]
    rows += [(3, "b", small), (4, "c", small), (5, "d", None)]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    ).coalesce(1)
    archives_df = write_archives(
        pages_df,
        tmp_path / "whole",
        datetime(2024, 2, 5, tzinfo=UTC),
        archive_bytes=1000,
    )
    assert normalise_archives(archives_df, tmp_path / "seekable").count() > 2
    records_df = read_records(read_index(spark, tmp_path / "seekable"))
    expected = [
        ("2", "revisit", "http://a.example/%C3%BC%0D%0AX:%20y", ""),
        *((page_id, "response", "about:blank", large) for page_id in ("1", "1", None)),
        ("3", "response", "b", small),
        ("4", "response", "c", small),
        ("5", "response", "d", ""),
    ]
    field_exprs = (
        f"fields['{name}']" for name in ("page-id", "warc-type", "warc-target-uri")
    )
    assert_rows(records_df, expected, *field_exprs, "string(payload)")
    fields_by_page_id = {
        row.fields.get("page-id"): row.fields for row in records_df.collect()
    }
    assert (
        fields_by_page_id["2"]["warc-refers-to"]
        == fields_by_page_id["1"]["warc-record-id"]
    )
    assert fields_by_page_id["2"]["warc-date"] == "2024-02-05T00:00:00Z"


def test_archived_pages_matches_sql_specification(spark, corpus):
    assert_matches_sql(
        archived_pages(spark, corpus), corpus, get_specification(archived_pages)
    )
