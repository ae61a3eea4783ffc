"""Readers for CSV extracts whose schema varies between files.

Two entry points produce the same output:

* `parse_files` takes any number of files as rows of `file_path` and `file_text`, in one Spark job.
* `parse_large_file` parses a single file of any size in parallel.

Both return *parsed records*: the typed fields and, for bad records, the `reason`, the offending
`column_name` and `value`, and the raw `record`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starloom.functions.text_values import is_mistyped, parse_value
from starloom.operators.dedup import drop_repeated_keys, sift_repeated_keys
from starloom.schema import FEEDS, INCREMENT_SUFFIX, TECHNICAL_COLUMNS, Feed
from starloom.sources.csv_records import (
    split_fields,
    parse_header,
    read_records,
    split_records,
)
from starloom.sources.extracts import with_dates

BAD_RECORD_COLUMNS = {
    "file_path": "string",
    "record_number": "bigint",
    "reason": "string",
    "column_name": "string",
    "value": "string",
    "record": "string",
    "report_date": "date",
}

_FILE_NAME_PATTERN = (
    rf"({'|'.join(feed.name for feed in FEEDS)})(?:{INCREMENT_SUFFIX})?\.csv\z"
)


def read_whole_files(
    reader: DataFrameReader | DataStreamReader, input_dir: str
) -> DataFrame:
    """Read each CSV file under `input_dir` as `file_path` and `file_text`; pass `spark.read` or `spark.readStream`."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = reader.load(
        input_dir,
        format="binaryFile",
        schema=schema,
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    return files_df.selectExpr("path AS file_path", "string(content) AS file_text")


def feed_name() -> Column:
    """Extract the feed name from the end of `file_path`, returning an empty string if no feed matches."""
    return F.regexp_extract("file_path", _FILE_NAME_PATTERN, 1)


def filter_feed_files(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the full and incremental extract files for `feed`."""
    return files_df.filter(feed_name() == feed.name)


def parse_files(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each file using its own header, preserving the `report_date` column of `files_df` if present."""
    if "report_date" not in files_df.columns:
        files_df = files_df.withColumn("report_date", F.lit(None).cast("date"))
    layouts_df = files_df.withColumn("header", parse_header("file_text")).withColumns(
        _parse_header_layout(F.col("header"), feed)
    )
    exploded_records = F.posexplode_outer(split_records("file_text")).alias(
        "record_number", "record"
    )
    records_df = layouts_df.select(
        "file_path", "report_date", "width", "positions", exploded_records
    ).filter("record_number > 0")
    # Casting fields dominates the cost, so repartition to spread a large file's records across tasks.
    return _cast_and_validate_records(
        records_df.repartition("file_path", F.expr("record_number div 1024")), feed
    )


def parse_large_file(
    spark: SparkSession, path: str, feed: Feed, report_date: date | None = None
) -> DataFrame:
    """Parse a single extract file. If a multiline record is too long to reassemble, each line becomes a bad record."""
    records_df = read_records(spark, path)
    (header,) = records_df.filter("record_number = 0").select(
        parse_header("record")
    ).first() or ([],)
    metadata_cols = {
        "file_path": F.lit(path),
        "report_date": F.lit(report_date).cast("date"),
    }
    layout_cols = _parse_header_layout(F.lit(header).cast("array<string>"), feed)
    layout_cols["width"] = F.when(F.col("is_fragment"), -1).otherwise(
        layout_cols["width"]
    )
    return _cast_and_validate_records(
        records_df.filter("record_number > 0").withColumns(metadata_cols | layout_cols),
        feed,
    )


def bad_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that failed validation and cannot be staged."""
    return parsed.filter("reason IS NOT NULL").select(*BAD_RECORD_COLUMNS)


def staged_records(parsed: DataFrame, feed: Feed, *, sifted: bool = False) -> DataFrame:
    """Return valid parsed records as staging rows, deduplicated by `uniq_id` within each file that has it.

    With `sifted`, most records skip the shuffle but are scanned several times, which suits large materialized inputs.
    """
    valid_df = parsed.filter("reason IS NULL")
    columns = ["file_path", "uniq_id", "report_date", *feed.columns]
    deduplicate = sift_repeated_keys if sifted else drop_repeated_keys
    deduplicated_df = deduplicate(
        valid_df.filter("has_uniq_id").select(*columns), ["uniq_id", "file_path"]
    )
    return with_dates(
        deduplicated_df.union(valid_df.filter("NOT has_uniq_id").select(*columns)), feed
    )


def detect_header_drift(files_df: DataFrame) -> DataFrame:
    """Compare each file's header with its stage table. Only unknown columns prevent an append."""
    columns_by_feed = F.create_map(
        *(F.lit(part) for feed in FEEDS for part in (feed.name, list(feed.columns)))
    )
    headers_df = files_df.filter(feed_name() != "").select(
        "file_path",
        feed_name().alias("table_name"),
        parse_header("file_text").alias("header"),
    )
    expected_cols = columns_by_feed[F.col("table_name")]
    unknown_cols = F.array_except(
        "header", F.concat(expected_cols, F.lit(list(TECHNICAL_COLUMNS)))
    )
    return headers_df.select(
        "file_path",
        "table_name",
        F.array_join(F.sort_array(F.array_except(expected_cols, "header")), ",").alias(
            "missing_columns"
        ),
        F.array_join(F.sort_array(unknown_cols), ",").alias("unknown_columns"),
        F.array_contains("header", "uniq_id").alias("has_uniq_id"),
        (F.size(unknown_cols) == 0).alias("appendable"),
    )


def _get_readable_columns(feed: Feed) -> dict[str, str]:
    """Return the columns to look up in a header, with their types. `uniq_id` is recognized for every feed."""
    return {"uniq_id": "string", **feed.delivered_columns}


def _parse_header_layout(header: Column, feed: Feed) -> dict[str, Column]:
    """Return the header's field count (`width`) and the 1-based `positions` of readable columns (0 if missing)."""
    positions = (
        F.array_position(header, name).cast("int")
        for name in _get_readable_columns(feed)
    )
    return {"width": F.size(header), "positions": F.array(*positions)}


def _cast_and_validate_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast and validate each `record` using its file's layout from `_parse_header_layout`."""
    column_types = _get_readable_columns(feed)
    position_exprs = {
        name: f"positions[{index}]" for index, name in enumerate(column_types)
    }
    raw_fields_df = records_df.withColumn(
        "fields", split_fields(F.col("record"))
    ).selectExpr(
        *records_df.columns,
        "size(fields) = width AS complete",
        *(
            f"get(fields, {position_exprs[name]} - 1) AS {name}_text"
            for name in column_types
        ),
    )
    typed_cols = {
        name: parse_value(f"{name}_text", sql_type)
        for name, sql_type in column_types.items()
    }
    for name, default in feed.defaults.items():
        typed_cols[name] = F.when(
            F.expr(f"{position_exprs[name]} = 0"), default
        ).otherwise(typed_cols[name])

    def build_error(
        position: str,
        reason: str,
        column_name: str = "string(NULL)",
        value: str = "string(NULL)",
    ) -> Column:
        return F.expr(
            f"struct({position} AS place, '{reason}' AS reason, {column_name} AS column_name, {value} AS value)"
        )

    type_errors = (
        F.when(
            is_mistyped(f"{name}_text", name),
            build_error(position_exprs[name], "mistyped", f"'{name}'", f"{name}_text"),
        )
        for name, sql_type in column_types.items()
        if sql_type != "string"
    )
    first_error = F.when(F.col("complete"), F.least(*type_errors)).otherwise(
        build_error("0", "field_count")
    )
    # The explode blocks predicate pushdown. Without it, a filter on `reason` would parse each record many times.
    validated_df = raw_fields_df.withColumns(typed_cols).withColumn(
        "fault", F.explode(F.array(first_error))
    )
    return validated_df.select(
        "file_path",
        "report_date",
        F.col("record_number").cast("bigint"),
        "fault.reason",
        "fault.column_name",
        "fault.value",
        F.expr("if(fault IS NULL, NULL, record) AS record"),
        F.expr(f"{position_exprs['uniq_id']} > 0 AS has_uniq_id"),
        "uniq_id",
        *feed.columns,
    )
