"""Tests for reading CSV extracts. The malformed records are synthetic."""

import csv
import io
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.schema import ACTIVITY, ORDERS
from starloom.session import session_settings
from starloom.sources.csv_files import (
    bad_records,
    detect_header_drift,
    parse_files,
    parse_large_file,
    staged_records,
    read_whole_files,
)
from starloom.sources.csv_records import read_records, split_records
from starloom.storage.scratch import CHECKPOINT_SETTING
from tests.support.rows import assert_rows, make_df, collect_rows
from tests.support.work import work_done


@pytest.fixture(params=["among_many_files", "as_one_large_file"])
def parse(request, spark, tmp_path):
    def parse_text(text):
        path = tmp_path / "user_order_log.csv"
        path.write_bytes(text.encode())
        if request.param == "as_one_large_file":
            return parse_large_file(spark, str(path), ORDERS)
        return parse_files(read_whole_files(spark.read, str(tmp_path)), ORDERS)

    return parse_text


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parses_quotes_line_breaks_blank_lines_and_byte_order_mark(parse, ending):
    lines = [
        '\ufeff"item_name",item_id',
        '"a ""q"", b",1',
        "",
        '"two\nlines",2',
        " padded ,3",
        '"NA",4',
        ",5",
    ]
    expected = [
        ('a "q", b', 1),
        ("two\nlines", 2),
        (" padded ", 3),
        (None, 4),
        (None, 5),
    ]
    assert_rows(
        staged_records(parse(ending.join(lines)), ORDERS),
        expected,
        "item_name",
        "item_id",
    )


@pytest.mark.parametrize(
    ("text", "status"),
    [("item_id,note\n1,\n", "shipped"), ("item_id,status\n1,\n", None)],
)
def test_status_defaults_only_when_column_is_missing(parse, text, status):
    assert_rows(
        staged_records(parse(text), ORDERS),
        [(1, status, None)],
        "item_id",
        "status",
        "quantity",
    )


def test_bad_records_report_first_error_and_preserve_raw_text(parse):
    parsed_df = parse(
        "quantity,date_time,item_id\n1,2024-02-05,7\nx,never,7\n1,2024-02-05\n1,2024-02-05,7,8\n"
    )
    expected = [
        ("mistyped", "quantity", "x", "x,never,7"),
        ("field_count", None, None, "1,2024-02-05"),
        ("field_count", None, None, "1,2024-02-05,7,8"),
    ]
    assert_rows(
        bad_records(parsed_df), expected, "reason", "column_name", "value", "record"
    )
    assert_rows(staged_records(parsed_df, ORDERS), [(1,)], "quantity")


def test_duplicate_key_check_ignores_bad_records(parse):
    parsed_df = parse("uniq_id,item_id\na,1\na,x\nb,2\nb,3\n,4\nNA,5\n")
    assert_rows(staged_records(parsed_df, ORDERS), [(1,)], "item_id")


@pytest.mark.parametrize(
    ("key", "expected"), [("uniq_id", [1]), ("note", [1, 2, 3, 4, 5])]
)
def test_sifted_option_drops_duplicate_keys_only_when_file_has_key_column(
    parse, key, expected
):
    parsed_df = parse(f"{key},item_id\na,1\na,x\nb,2\nb,3\n,4\nNA,5\n")
    assert_rows(
        staged_records(parsed_df, ORDERS, sifted=True), zip(expected), "item_id"
    )


def test_headers_and_key_uniqueness_are_scoped_per_file(spark):
    texts = {
        "one": "uniq_id,quantity\na,1\n",
        "two": "quantity,uniq_id\n2,a\n",
        "bare": "quantity\n3\n3\n",
        "no": "",
    }
    parsed_df = parse_files(
        make_df(spark, "file_path string, file_text string", texts.items()), ACTIVITY
    )
    expected = [("one", 1), ("two", 2), ("bare", 3), ("bare", 3)]
    assert_rows(staged_records(parsed_df, ACTIVITY), expected, "file_path", "quantity")


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_records_are_preserved_across_input_split_boundaries(spark, parse, quoting):
    rng, buffer = Random(10), io.StringIO()

    def generate_name():
        tokens = ["a", "é", ",", '"', '",', "\n", "\n\n", "\r\n", "b" * 300]
        return "".join(rng.choices(tokens, k=rng.randint(1, 6)))

    rows = [(generate_name(), item_id, generate_name()) for item_id in range(60)] + [
        ("a\n" * 900, 60, "plain")
    ]
    csv.writer(buffer, quoting=quoting).writerows(
        [("item_name", "item_id", "last_name"), *rows]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_rows(
            staged_records(parse(buffer.getvalue()), ORDERS),
            rows,
            "item_name",
            "item_id",
            "last_name",
        )


@pytest.mark.parametrize("nails", [1, 2])
def test_quote_inside_unquoted_field_is_literal(parse, nails):
    parsed_df = parse(
        "item_name,item_id\n" + '5" nail,1\nbolt,2\n' * nails + '"two\nlines",3\n'
    )
    expected = [('5" nail', 1), ("bolt", 2)] * nails + [("two\nlines", 3)]
    assert_rows(staged_records(parsed_df, ORDERS), expected, "item_name", "item_id")


def test_repeated_header_is_reported_as_bad_record_with_record_number(parse):
    parsed_df = parse(
        ' \t\n\nitem_id,item_name\n1,"a\n\nb"\n\nitem_id,item_name\n"2,never closed\n3,c'
    )
    assert_rows(
        bad_records(parsed_df), [(2, "item_id"), (3, '"2')], "record_number", "value"
    )
    assert_rows(staged_records(parsed_df, ORDERS), [(1,), (3,)], "item_id")


@pytest.mark.parametrize("quote_weight", [1, 8])
def test_parallel_read_matches_whole_file_read_with_stray_quotes(
    spark, tmp_path, quote_weight
):
    tokens = ['"', '""', ",", "a", " ", "\n", "\r\n", "\r"]
    path = tmp_path / "stray.csv"
    weights = [quote_weight, 3, 20, 20, 3, 20, 3, 1]
    path.write_bytes(
        "".join(Random(quote_weight).choices(tokens, weights, k=9000)).encode()
    )
    expected_df = read_whole_files(spark.read, str(tmp_path)).select(
        F.posexplode(split_records("file_text"))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        records_df = read_records(spark, str(path))
    assert_rows(records_df, collect_rows(expected_df), "record_number", "record")


@pytest.mark.parametrize("quote_weight", [0.05, 4])
def test_record_numbers_are_stable_when_splits_share_task_and_settings_change(
    spark, tmp_path, quote_weight
):
    tokens = ['"', '""', ",", "a", "\n"]
    path = tmp_path / "stray.csv"
    path.write_text(
        "".join(Random(3).choices(tokens, [quote_weight, 2, 20, 20, 20], k=200_000))
    )
    expected_df = read_whole_files(spark.read, str(tmp_path)).select(
        F.posexplode(split_records("file_text"))
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "25000",
        "spark.sql.files.maxPartitionNum": "3",
    }
    with session_settings(spark, settings):
        records_df = read_records(spark, str(path)).select("record_number", "record")
        assert_rows(records_df, collect_rows(expected_df))
    assert_rows(expected_df.exceptAll(records_df), [])
    assert records_df.sparkSession is spark


def test_large_file_is_not_copied_to_scratch_space(spark, tmp_path):
    rng = Random(4)
    path = tmp_path / "large.csv"
    scratch_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    records = [
        rng.randbytes(100).hex() if index % 1000 else '"two\nlines"'
        for index in range(10_000)
    ]
    path.write_text("\n".join(records))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    assert_rows(
        read_records(spark, str(path)), enumerate(records), "record_number", "record"
    )
    bytes_written = sum(
        file.stat().st_size
        for file in set(scratch_dir.rglob("*.parquet")) - existing_files
    )
    assert bytes_written < path.stat().st_size / 100


@pytest.mark.parametrize(("last", "passes"), [('"one, line"', 2), ('"two\nlines"', 3)])
def test_extra_scan_runs_only_when_file_has_multiline_records(
    spark, tmp_path, last, passes
):
    records = [*map(str, range(10_000)), last]
    (tmp_path / "large.csv").write_text("\n".join(records))
    with work_done(spark) as metrics:
        assert_rows(
            read_records(spark, str(tmp_path / "large.csv")),
            enumerate(records),
            "record_number",
            "record",
        )
    assert metrics["rows_read"] // len(records) == passes


def test_oversized_multiline_record_is_returned_as_line_fragments(spark, tmp_path):
    (tmp_path / "long.csv").write_text('"short\none"\n"stray\nsound line\nstray"\nlast')
    fragments = [(1, line, True) for line in ('"stray', "sound line", 'stray"')]
    records_df = read_records(spark, str(tmp_path / "long.csv"), max_record_bytes=15)
    assert_rows(
        records_df, [(0, '"short\none"', False), *fragments, (2, "last", False)]
    )


def test_header_is_first_non_blank_line(spark):
    texts = {
        "a/customer_research.csv": "\ufeff \t\r\n\nuniq_id,z\n",
        "b/customer_research.csv": " \n\t",
    }
    drift_df = detect_header_drift(
        make_df(spark, "file_path string, file_text string", texts.items())
    )
    assert_rows(drift_df, [("z", True), ("", False)], "unknown_columns", "has_uniq_id")


@pytest.mark.parametrize("text", ["", "\n", "item_id\r\n"])
def test_file_without_records_returns_no_rows(parse, text):
    assert_rows(parse(text), [])


def test_long_fields_and_files_are_not_truncated(parse):
    long_name = 'say ""so"",\n' * 50_000
    parsed_df = parse(f'item_name,item_id\n"{long_name}",1\n' + "a,1\n" * 20_000)
    assert_rows(
        staged_records(parsed_df, ORDERS),
        [(20_001, 500_000)],
        "count(*)",
        "max(length(item_name))",
    )


def test_file_is_appendable_unless_it_has_unknown_columns(spark):
    texts = {
        "a/user_activity_log.csv": "id,quantity\r\n1,2",
        "b/user_activity_log_inc.csv": "uniq_id,z,Quantity,z",
    }
    drift_df = detect_header_drift(
        make_df(spark, "file_path string, file_text string", texts.items())
    )
    expected = [
        ("action_id,customer_id,date_time", "", False, True),
        ("action_id,customer_id,date_time,quantity", "Quantity,z", True, False),
    ]
    assert_rows(
        drift_df,
        expected,
        "missing_columns",
        "unknown_columns",
        "has_uniq_id",
        "appendable",
    )
