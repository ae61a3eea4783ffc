"""Recompress WARC archives so that they are seekable and splittable.

An archive compressed as a single gzip stream can only be read sequentially, by one task. It is decompressed once
and rewritten with one gzip member per record. A sidecar index stores each member's offset, which allows random
access to records and lets multiple tasks read one archive in parallel.
"""

import json
import zlib
from collections.abc import Iterator
from gzip import BadGzipFile, GzipFile
from hashlib import sha256
from itertools import chain
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import DeliveryError
from starloom.llm.support import files
from starloom.llm.support.tables import get_shuffle_partitions, store
from starloom.llm.support.tasks import ship_package
from starloom.llm.warc.records import RECORD_END, parse_fields, read_block, read_header
from starloom.storage.location import Location

INDEX_SUFFIX = ".index.jsonl"

_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def normalise_archives(
    archives: DataFrame, output_dir: str, compression_level: int = 4
) -> DataFrame:
    """Recompress the gzip files at the URIs in column `archive` into `output_dir`; return `source` and `archive`.

    Headers and blocks are preserved byte for byte, regardless of the source's gzip member boundaries, and records
    of any size are streamed. Null and duplicate URIs are skipped, and an archive with no records produces an empty
    archive. A corrupt archive fails the job with an error naming the file. The index is committed last, so a rerun
    skips completed archives.
    """
    location = Location(archives.sparkSession, output_dir)
    location.make_folder()
    output_uri = location.uri()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            # The hash prefix avoids collisions between sources with the same name in different directories.
            archive = f"{output_uri}/{sha256(source.encode()).hexdigest()[:16]}-{source.rpartition('/')[2]}"
            if not files.exists(archive + INDEX_SUFFIX):
                _rewrite_archive(source, archive, compression_level)
            yield pa.record_batch({"source": [source], "archive": [archive]})

    ship_package(archives.sparkSession)
    sources = archives.select("archive").filter("archive IS NOT NULL").distinct()
    sources = sources.repartition(get_shuffle_partitions(archives))
    return store(
        sources.mapInArrow(normalise_partition, "source string, archive string")
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes: each member's `archive`, `offset`, `length`, `record_type`, `record_id` and `url`."""
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
        .json(str(archive_dir))
    )
    archive = F.concat(F.lit(f"{Location(spark, archive_dir).uri()}/"), "file")
    return index.select(archive.alias("archive"), *index.columns[1:])


def _rewrite_archive(source_uri: str, target_uri: str, compression_level: int) -> None:
    file_name = target_uri.rpartition("/")[2]
    try:
        with (
            files.open_file(source_uri) as compressed,
            files.create_file(target_uri + INDEX_SUFFIX) as index,
            files.create_file(target_uri) as output,
        ):
            for entry in _copy_records(
                GzipFile(fileobj=compressed, mode="rb"), output, compression_level
            ):
                index.write(f"{json.dumps({'file': file_name, **entry})}\n".encode())
    except (DeliveryError, BadGzipFile, EOFError, zlib.error) as error:
        raise DeliveryError(f"{unquote(source_uri)} is damaged: {error}") from error


def _copy_records(
    stream: BinaryIO, output: pa.NativeFile, compression_level: int
) -> Iterator[dict[str, object]]:
    """Write each record as a separate gzip member and yield its index entry."""
    while header := read_header(stream):
        fields = parse_fields(header)
        offset = output.tell()
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        for chunk in chain([header], read_block(stream, fields), [RECORD_END]):
            output.write(compressor.compress(chunk))
        output.write(compressor.flush())
        yield {
            "offset": offset,
            "length": output.tell() - offset,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
        }
