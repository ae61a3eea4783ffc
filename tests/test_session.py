"""Tests for Spark session settings and concurrent actions."""

import time

import pytest

from starloom.session import derive_session, run_concurrently, session_settings

SET = "spark.sql.shuffle.partitions"
UNSET = "spark.sql.files.minPartitionNum"


def test_settings_are_restored_after_exception(spark):
    original_value = spark.conf.get(SET)
    with pytest.raises(KeyError), session_settings(spark, {SET: "3", UNSET: "5"}):
        raise KeyError
    assert (spark.conf.get(SET), spark.conf.get(UNSET, None)) == (original_value, None)


def test_derived_session_inherits_settings_and_isolates_overrides(spark):
    with session_settings(spark, {SET: "3"}):
        derived_session = derive_session(spark, {UNSET: "5"})
    assert (derived_session.conf.get(SET), derived_session.conf.get(UNSET)) == (
        "3",
        "5",
    )
    assert spark.conf.get(UNSET, None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed == ["slow"]
