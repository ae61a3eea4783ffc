"""Read records from seekable WARC archives using their index entries."""

import gzip
from collections.abc import Iterator
from io import BytesIO
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.support import files
from starloom.llm.support.tables import get_shuffle_partitions
from starloom.llm.support.tasks import BATCH_BYTES, ship_package
from starloom.llm.warc.records import RECORD_END, parse_fields, read_block, read_header

# Input split size. Gzip members that start in the same split are read by one task, in offset order.
_SPLIT_BYTES = 4 << 20

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORDS_SCHEMA = pa.schema(
    {"fields": _FIELDS_TYPE, "http_fields": _FIELDS_TYPE, "payload": pa.binary()}
)


def read_records(index: DataFrame) -> DataFrame:
    """Read the record at each `archive`, `offset` and `length`; return its `fields`, `http_fields` and `payload`.

    Field names are lowercased. For a record with no HTTP message, the payload is the entire content block. Filter
    the index to read a subset of records.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in _iter_records(
            entry for batch in batches for entry in batch.to_pylist()
        ):
            buffer.append(record)
            buffered_bytes += len(record["payload"]) + 1024
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)

    ship_package(index.sparkSession)
    entries = index.select("archive", "offset", "length")
    splits = entries.repartition(
        get_shuffle_partitions(index), "archive", F.expr(f"offset DIV {_SPLIT_BYTES}")
    )
    return splits.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _iter_records(entries: Iterator[dict]) -> Iterator[dict]:
    for archive, members in groupby(entries, itemgetter("archive")):
        with files.open_file(archive) as file:
            for member in members:
                stream = BytesIO(
                    gzip.decompress(file.read_at(member["length"], member["offset"]))
                )
                fields = parse_fields(read_header(stream))
                http_header, payload = b"", b"".join(read_block(stream, fields))
                if fields.get("content-type", "").startswith("application/http"):
                    http_header, _, payload = payload.partition(RECORD_END)
                yield {
                    "fields": fields,
                    "http_fields": parse_fields(http_header),
                    "payload": payload,
                }
