"""End-to-end CLI tests, from a manifest and CSV files to SQL query results. All input files are synthetic."""

import json
from datetime import date

import pytest

from starloom.catalog import QUERIES
from starloom.cli import main
from tests.support.rows import assert_rows, order, write_deliveries


@pytest.fixture
def run(warehouse):
    return lambda command, *args: main(
        [command, "--warehouse", warehouse.path, *map(str, args)]
    )


def write_report(output_dir, suffix, orders_csv):
    contents = {
        "user_order_log": orders_csv,
        "user_activity_log": "date_time,action_id\n",
        "customer_research": "date_id\n",
    }
    paths = {name + suffix: output_dir / f"{name}{suffix}.csv" for name in contents}
    for path, csv_text in zip(paths.values(), contents.values(), strict=True):
        path.write_text(csv_text)
    manifest_path = output_dir / f"manifest{suffix}.json"
    manifest_path.write_text(
        json.dumps({"status": "SUCCESS", "data": {"s3_path": paths}}, default=str)
    )
    return manifest_path


def test_full_and_daily_load_from_csv_files(spark, tmp_path, run):
    full_csv = "id,uniq_id,date_time,quantity,payment_amount\n1,a,2024-02-04,2,9.00\n2,b,2024-02-04,1,1\n2,b,,,\n"
    daily_csv = "status,payment_amount,quantity,date_time\nrefunded,4.50,1,2024-02-05 00:00:00\n"
    assert run("full-load", "--manifest", write_report(tmp_path, "", full_csv)) == 0
    assert run("compact") == 0
    assert (
        run(
            "daily-load",
            "--manifest",
            write_report(tmp_path, "_inc", daily_csv),
            "--date",
            "2024-02-05",
        )
        == 0
    )
    query = """SELECT day_num, payment_amount, (SELECT count(*) FROM stage.user_order_log) AS staged
                   FROM mart.f_daily_sales JOIN mart.d_calendar USING (date_id)"""
    assert run("sql", query, "--output", tmp_path / "result") == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")), [(4, "9.00", 2), (5, "-4.50", 2)]
    )


def test_daily_load_fails_without_delivery(run, empty_deliveries, caplog):
    assert run("daily-load", "--deliveries", empty_deliveries) == 1
    assert "nothing was delivered" in caplog.text


def test_strict_backfill_commits_valid_dates_in_range_and_exits_nonzero(
    tmp_path, run, capsys
):
    orders = [
        order(f"2024-02-0{day}", report_date=f"2024-02-0{day}", quantity=day - 5)
        for day in (5, 6, 7)
    ]
    deliveries_dir = write_deliveries(tmp_path, user_order_log_inc=orders)
    assert (
        run(
            "backfill",
            "--deliveries",
            deliveries_dir,
            "--last=2024-02-06",
            "--matching=midnight",
            "--strict",
        )
        == 1
    )
    output = capsys.readouterr().out
    assert "2024-02-05 |aborted" in output
    assert "2024-02-06 |committed" in output
    assert "2024-02-07" not in output


def test_export_requires_database(run):
    assert run("export") == 1


def test_query_persists_table_to_warehouse(run, warehouse, small_sample):
    assert run("query", "build_item_dimension", "--deliveries", small_sample) == 0
    assert [table.name for table in warehouse.mart.snapshot().tables()] == ["d_item"]


def test_list_prints_all_queries(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
