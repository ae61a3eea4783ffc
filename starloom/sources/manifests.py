"""Resolve the report service's JSON responses to the files to load.

A successful response is a manifest: `{"status": "SUCCESS", "data": {"s3_path": {"<feed>": "<path>"}}}`.
The manifest for an increment lists its files under `<feed>_inc`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.schema import FEEDS, INCREMENT_SUFFIX

# Terminal statuses, and the number of polls after which a request times out.
SUCCESS = "SUCCESS"
NOT_FOUND = "NOT FOUND"
MAX_ATTEMPTS = 8

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def filter_terminal_responses(responses: DataFrame) -> DataFrame:
    """Return the terminal responses with their `verdict` and, on success, the `paths` map."""
    return _with_paths(_with_terminal_status(responses).filter("verdict IS NOT NULL"))


def get_first_terminal_responses(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the first terminal response for each request.

    `first_answered_at` is the time of the request's earliest response of any status. A request with no
    terminal response within `max_attempts` gets the verdict 'timed_out'.
    """
    response = F.struct("attempt", "report_date", "received_at", "verdict", "body")
    terminal_attempt = F.expr(
        f"if(verdict IS NOT NULL AND attempt <= {max_attempts}, attempt, NULL)"
    )
    return _with_paths(
        _with_terminal_status(responses)
        .groupBy("request_id")
        .agg(
            F.min("received_at").alias("first_answered_at"),
            F.min_by(response, terminal_attempt).alias("answer"),
        )
        .select("request_id", "first_answered_at", "answer.*")
        .fillna({"verdict": "timed_out"})
    )


def locate_files(responses: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return one row per terminal response and feed, with its `file_path` and `outcome`.

    The outcome is 'ready', 'missing_key', 'missing_file', or the verdict of an unsuccessful response.
    """
    manifest_files = responses.withColumn(
        "table_name", F.explode(F.lit([feed.name for feed in FEEDS]))
    ).withColumn(
        "file_path",
        F.expr(
            f"paths[concat(table_name, if(report_date IS NULL, '', '{INCREMENT_SUFFIX}'))]"
        ),
    )
    return manifest_files.join(
        stored_files.selectExpr("file_path", "true AS stored"), "file_path", "left"
    ).selectExpr(
        "request_id",
        "table_name",
        "attempt",
        """CASE WHEN verdict != 'success' THEN verdict
                WHEN file_path IS NULL THEN 'missing_key'
                WHEN stored THEN 'ready'
                ELSE 'missing_file' END AS outcome""",
        "file_path",
        "report_date",
    )


def resolve_requests(responses: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return the file to load for each request and feed, or the reason it is unavailable."""
    return locate_files(get_first_terminal_responses(responses), stored_files).drop(
        "report_date"
    )


def filter_complete_manifests(manifest_files: DataFrame) -> DataFrame:
    """Keep only manifests with all three files ready, so that a report is never partially loaded."""
    response_window = Window.partitionBy("request_id", "attempt")
    is_complete = F.every(F.col("outcome") == "ready").over(response_window)
    return (
        manifest_files.withColumn("complete", is_complete)
        .filter("complete")
        .drop("complete")
    )


def get_files_to_load(complete_manifests: DataFrame) -> DataFrame:
    """Deduplicate the files in complete manifests, keeping the earliest report date for each."""
    return complete_manifests.groupBy("table_name", "file_path").agg(
        F.min("report_date").alias("report_date")
    )


def _with_terminal_status(responses: DataFrame) -> DataFrame:
    """Add the terminal status as `verdict`, which is null while the request is still in progress."""
    # Spark ignores trailing text after a JSON value. To detect it, wrap the body in an array with its checksum last.
    wrapped_body = F.format_string('[%s, {"status": "%s"}]', "body", F.md5("body"))
    objects = F.from_json(
        wrapped_body, "array<struct<status string>>", _STRICT_JSON_OPTIONS
    )
    terminal_status = F.expr(
        f"""CASE WHEN get(objects, 0) IS NULL OR NOT get(objects, 1).status <=> md5(body) THEN 'bad_response'
                 WHEN get(objects, 0).status = '{SUCCESS}' THEN 'success'
                 WHEN get(objects, 0).status = '{NOT_FOUND}' AND report_date IS NOT NULL THEN 'not_found' END"""
    )
    return (
        responses.withColumn("objects", objects)
        .withColumn("verdict", terminal_status)
        .drop("objects")
    )


def _with_paths(responses: DataFrame) -> DataFrame:
    manifest = F.from_json(
        "body", "data struct<s3_path map<string, string>>", _STRICT_JSON_OPTIONS
    )
    return responses.withColumn(
        "paths", F.when(F.col("verdict") == "success", manifest["data"]["s3_path"])
    ).drop("body")
