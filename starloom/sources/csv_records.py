"""Split CSV text into records and fields. Quoted fields may contain commas, doubled quotes and line breaks.

Spark's CSV reader is unsuitable for the extracts for two reasons: it applies the first file's header to all
files, and in multiline mode it reads each file in a single task.

A quote starts a quoted field only if it is the field's first character and has a matching closing quote; any
other quote is literal text. Lines that are empty or contain only spaces and tabs are not records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import derive_session
from starloom.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_and_count,
)

# A stray opening quote can make one record span much of a file. Records above this size are not reassembled.
MAX_RECORD_BYTES = 16 << 20

_BYTE_ORDER_MARK = "\ufeff"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

# The index entry for a 4096-line block is roughly the size of this many rows of a narrow table.
_ROWS_PER_BLOCK = 16

_BLOCK_EXPR = "shiftright(run, 6) AS block"
_RUN_FIELDS = ("starts", "spread", "earlier_records")

# All quantifiers are possessive, so matching takes linear time and constant stack space on any input.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_BLANK_LINE_PATTERN = r"[ \t]*+\r?+(?:\n|\z)"
_RECORD_PATTERN = (
    rf"(?<![^\n])(?!{_BLANK_LINE_PATTERN}){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_PATTERN}\z'
)


def split_records(text_col: str) -> Column:
    """Split a column containing a whole file into an array of records, header first."""
    return F.regexp_extract_all(_strip_bom(text_col), F.lit(_RECORD_PATTERN), 0)


def parse_header(text_col: str) -> Column:
    """Return the header fields from a column containing a file's text, or an empty array for a blank file."""
    header = F.regexp_extract(_strip_bom(text_col), _RECORD_PATTERN, 0)
    return F.when(header == "", F.array()).otherwise(split_fields(header))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records contain no quotes and use a plain split."""

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(field, r'\A"|"\z', "")
        return F.when(
            field.rlike(rf'\A"{_QUOTED_PATTERN}"\z'),
            F.replace(inner, F.lit('""'), F.lit('"')),
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read a file of any size into `record_number` (zero-based) and `record`, matching `split_records`.

    Spark's text reader distributes the lines across tasks, and running totals assign each line to its record.
    A multiline record larger than `max_record_bytes` is returned line by line, flagged with `is_fragment`.

    Only multiline records are copied to scratch space. The file is scanned once to number its lines, once for
    multiline records if there are any, and once when the result is evaluated. It must not change between scans.
    """
    lines = _read_lines(_derive_fixed_split_session(spark), path)
    blocks = _build_block_index(lines)
    # If no block passes the filter, adaptive query execution eliminates the join and this file scan.
    multiline_df = materialize(
        _assign_record_numbers(
            lines, blocks.filter("exists(spread, mask -> mask != 0)")
        ).filter("is_spread")
    )
    is_fragment = (F.sum(F.octet_length("line") + 1) > max_record_bytes).alias(
        "is_fragment"
    )
    multiline_df = lookup_join(
        multiline_df,
        multiline_df.groupBy("record_number").agg(is_fragment),
        ["record_number"],
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("part", "place", "line")))[
        "line"
    ]
    assembled_df = (
        multiline_df.filter("NOT is_fragment")
        .groupBy("record_number")
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
    )
    single_line_df = _assign_record_numbers(lines, blocks).filter(
        "is_start AND NOT is_spread"
    )
    # Start the union with an empty DataFrame so that the result belongs to the caller's session.
    records = union_all(
        [
            spark.range(1).select().limit(0),
            single_line_df,
            assembled_df,
            multiline_df.filter("is_fragment"),
        ]
    )
    record = F.regexp_replace("line", r"\r\z", "").alias("record")
    return records.select(
        "record_number", record, F.expr("is_fragment <=> true AS is_fragment")
    )


def _build_block_index(lines: DataFrame) -> DataFrame:
    """Materialize an index that maps lines to record numbers, with one row per block of 64 runs.

    Record numbers are computed from a few bits per line rather than from the text. The index gets a broadcast
    hint unless the file has hundreds of millions of lines.
    """
    runs = materialize(_build_run_masks(lines))
    sorted_runs = F.sort_array(F.collect_list(F.struct("run", *_RUN_FIELDS)))
    by_block = _compute_run_offsets(_with_quote_masks(runs)).groupBy(
        "part", F.expr(_BLOCK_EXPR)
    )
    blocks, block_count = materialize_and_count(
        by_block.agg(
            F.min("run").alias("first_run"),
            *(sorted_runs[name].alias(name) for name in _RUN_FIELDS),
        )
    )
    drop_materialized(runs)
    return broadcast_if_small(blocks, block_count * _ROWS_PER_BLOCK)


def _assign_record_numbers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign a `record_number` to each line in the given blocks.

    `is_start` flags the first line of a record, and `is_spread` flags the lines of multiline records.
    """
    joined_df = lines.selectExpr("*", _BLOCK_EXPR).join(blocks, ["part", "block"])
    return joined_df.withColumns(
        {name: F.expr(f"{name}[int(run - first_run)]") for name in _RUN_FIELDS}
    ).selectExpr(
        "part",
        "place",
        "line",
        "getbit(starts, bit) = 1 AS is_start",
        "getbit(spread, bit) = 1 AS is_spread",
        "earlier_records + bit_count(shiftleft(starts, 63 - bit)) - 1 AS record_number",
    )


def _derive_fixed_split_session(spark: SparkSession) -> SparkSession:
    """Derive a session whose file splits are the same on every scan, even if settings change or executors are added."""
    filesystem_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if not key.startswith("spark.")
    }
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return derive_session(
        spark, {**filesystem_conf, _MIN_PARTITIONS_SETTING: min_partitions}
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its partition's file offset (`part`) and its index in that partition (`place`).

    Lines are grouped into runs of 64: `run` is the index of the run, and `bit` is the line's position in it.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("part"),
        # The lower 33 bits hold the row index within the partition.
        (F.monotonically_increasing_id() % (1 << 33)).alias("place"),
    )
    return lines.selectExpr(
        "*", "shiftright(place, 6) AS run", "int(place & 63) AS bit"
    )


def _build_run_masks(lines: DataFrame) -> DataFrame:
    """Aggregate each run into bitmasks of its non-blank (`filled`) lines and quote state transitions.

    A `forcing` line ends in the same state regardless of its start state: inside quotes if it is also `flipping`.
    Any other `flipping` line toggles the state. `last_unpaired` is the `place` of the last line with an unpaired quote.
    """
    line = F.col("line")
    has_unpaired_quote = line.contains('"') & ~line.rlike(rf"\A{_QUOTED_PATTERN}\z")
    opens_quote = has_unpaired_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    stays_in_quotes = ~has_unpaired_quote | F.concat(F.lit('"'), line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    conditions = {
        "filled": ~line.rlike(rf"\A{_BLANK_LINE_PATTERN}"),
        "flipping": opens_quote,
        "forcing": opens_quote == stays_in_quotes,
    }
    masks = (
        F.bit_or(
            F.when(conditions[name], F.expr("shiftleft(1L, bit)")).otherwise(0)
        ).alias(name)
        for name in conditions
    )
    last_unpaired = F.max(F.when(has_unpaired_quote, F.col("place"))).alias(
        "last_unpaired"
    )
    return lines.groupBy("part", "run").agg(*masks, last_unpaired)


def _with_quote_masks(runs: DataFrame) -> DataFrame:
    """Add bitmasks for the quote state at the end of each line.

    `inside` marks lines that end inside quotes, assuming the run starts outside them. `forced` marks lines whose
    end state does not depend on the run's start state.
    """
    # The last line with an unpaired quote cannot open a quoted field, because no later line could close it.
    position = F.struct("part", "last_unpaired")
    is_last = (
        position
        == runs.filter("last_unpaired IS NOT NULL").agg(F.max(position)).scalar()
    )
    runs = runs.withColumn(
        "closing",
        F.when(is_last, F.expr("shiftleft(1L, int(last_unpaired & 63))")).otherwise(0),
    )
    passthrough_cols = ("part", "run", "filled")
    runs = runs.selectExpr(
        *passthrough_cols,
        "flipping & ~closing AS inside",
        "forcing | closing AS forced",
    )
    # Prefix scan: each step doubles the number of lines covered by each bit.
    for shift in (1, 2, 4, 8, 16, 32):
        inside = f"inside ^ (shiftleft(inside, {shift}) & ~forced)"
        forced = f"forced | shiftleft(forced, {shift})"
        runs = runs.selectExpr(
            *passthrough_cols, f"{inside} AS inside", f"{forced} AS forced"
        )
    return runs


def _compute_run_offsets(runs: DataFrame) -> DataFrame:
    """Compute each run's record offset (`earlier_records`) and its `starts` and `spread` bitmasks.

    `starts` marks the first line of each record, and `spread` marks the lines of multiline records.

    Each partition is evaluated for both start states, outside and inside quotes. A window over one row per
    partition then resolves the actual state.
    """

    def ends_in_quotes_mask(starts_in_quotes: str) -> str:
        return f"if({starts_in_quotes}, inside ^ ~forced, inside)"

    def continuation_mask(starts_in_quotes: str) -> str:
        return f"(shiftleft({ends_in_quotes_mask(starts_in_quotes)}, 1) | bigint({starts_in_quotes}))"

    def record_start_mask(starts_in_quotes: str) -> Column:
        return F.expr(f"filled & ~{continuation_mask(starts_in_quotes)}")

    partition_window = Window.partitionBy("part").orderBy("run")
    # A mask's sign bit holds the state at the end of the run.
    transitions = runs.selectExpr(
        "*", "inside < 0 AS flips", "if(forced < 0, inside < 0, NULL) AS forces"
    )
    began_inside, was_forced = (
        F.lag(name, default=False).over(partition_window)
        for name in ("is_inside", "is_forced")
    )
    runs = _with_quote_state(transitions, partition_window).withColumns(
        {"began_inside": began_inside, "was_forced": was_forced}
    )
    start_masks = {
        "if_outside": record_start_mask("began_inside"),
        "if_inside": record_start_mask("began_inside = was_forced"),
    }
    runs = runs.withColumns(
        {
            name: F.sum(F.bit_count(mask)).over(_cumulative_window(partition_window))
            for name, mask in start_masks.items()
        }
    )

    start_state = "began_inside != (opens_inside AND NOT was_forced)"
    cumulative_count = F.expr(
        "earlier_records + if(opens_inside, if_inside, if_outside)"
    )
    return runs.join(_compute_partition_start_states(runs), "part").select(
        "part",
        "run",
        record_start_mask(start_state).alias("starts"),
        F.expr(
            f"{continuation_mask(start_state)} | {ends_in_quotes_mask(start_state)} AS spread"
        ),
        (cumulative_count - F.bit_count(record_start_mask(start_state))).alias(
            "earlier_records"
        ),
    )


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote state after each transition (`is_inside`), starting outside quotes.

    `is_forced` is true once any transition has set the state unconditionally.
    """
    transitions = transitions.withColumn(
        "is_odd", F.count_if("flips").over(_cumulative_window(window)) % 2 == 1
    )
    correction = F.last(F.col("forces") != F.col("is_odd"), ignorenulls=True).over(
        _cumulative_window(window)
    )
    return transitions.withColumn("correction", correction).selectExpr(
        *(
            name
            for name in transitions.columns
            if name not in ("is_odd", "flips", "forces")
        ),
        "is_odd != coalesce(correction, false) AS is_inside",
        "correction IS NOT NULL AS is_forced",
    )


def _compute_partition_start_states(runs: DataFrame) -> DataFrame:
    """Compute each partition's initial quote state (`opens_inside`) and record offset (`earlier_records`)."""
    end_states = runs.groupBy("part").agg(
        *(
            F.max_by(name, "run").alias(name)
            for name in ("is_inside", "is_forced", "if_outside", "if_inside")
        )
    )
    transitions = end_states.selectExpr(
        "part",
        "if_outside",
        "if_inside",
        "is_inside AS flips",
        "if(is_forced, is_inside, NULL) AS forces",
    )
    file_window = Window.orderBy("part")
    partitions = _with_quote_state(transitions, file_window).withColumn(
        "opens_inside", F.lag("is_inside", 1, False).over(file_window)
    )
    record_count = F.expr("if(opens_inside, if_inside, if_outside)")
    return materialize(
        partitions.select(
            "part",
            "opens_inside",
            (
                F.sum(record_count).over(_cumulative_window(file_window)) - record_count
            ).alias("earlier_records"),
        )
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _strip_bom(text_col: str) -> Column:
    return F.ltrim(text_col, F.lit(_BYTE_ORDER_MARK))
