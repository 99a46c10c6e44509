"""Reassemble CSV records with multiline quoted values, without reading a whole file in a single task.

Each line is a state transition: it starts inside or outside a quoted value, and its fields determine
the end state in each case. Transitions are composed within blocks of lines, then across a file's blocks.
Only headers and lines containing a quote are processed, each reduced to three flags.

A quote opens a value only at the start of a field, so bare quotes within a value don't change the state.
If a value is never closed, or a line is not a valid continuation, the opening quote is treated as an
error. The lines are then left unmerged, and only the first is malformed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.csv_fields import ends_inside_quotes, is_valid_record
from tillhouse.operators.ordering import with_previous_row
from tillhouse.storage.workspace import materialize

# Maximum lines per block. Each block's transitions are composed in a single task.
BLOCK_LINES = 250_000

# Maps each end-state column to the start state it assumes. True means inside a quoted value.
_END_STATE_COLUMNS = {"from_outside": False, "from_inside": True}


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge materialized, LF-delimited ``read_lines`` output into one row per record, stripping any trailing CR."""
    transitions = materialize(_get_quote_transitions(lines))
    if not transitions.filter("opens").isEmpty():
        span_lines = materialize(
            _find_quoted_spans(transitions).selectExpr(
                "record", "explode(sequence(record, last)) AS ingest_seq"
            )
        )
        sorted_lines = sort_array(collect_list(struct("ingest_seq", "line")))
        merged = lines.join(span_lines, "ingest_seq").groupBy(
            col("record").alias("ingest_seq"), "file_name"
        )
        merged = merged.agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["line"], "\n").alias("line"),
        )
        lines = materialize(
            lines.join(span_lines, "ingest_seq", "left_anti").unionByName(merged)
        )
    return lines.withColumn("line", _strip_trailing_cr(col("line")))


def _get_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag whether a line ``opens`` a quoted value from outside, and ``stays`` in or ``closes`` one from inside."""
    line = col("line")
    is_header = col("line_no") == 1
    continuation = concat(lit('"'), line)
    return lines.filter(line.contains('"') | is_header).select(
        "file_name",
        "ingest_seq",
        ends_inside_quotes(line).alias("opens"),
        (~is_header & ends_inside_quotes(continuation)).alias("stays"),
        (
            ~is_header
            & is_valid_record(_strip_trailing_cr(continuation), bare_quotes=True)
        ).alias("closes"),
    )


def _find_quoted_spans(transitions: DataFrame) -> DataFrame:
    """Return the ``ingest_seq`` range, from ``record`` to ``last``, of each properly closed multiline record."""
    states = transitions.withColumns(
        {
            "block": expr(f"ingest_seq div {BLOCK_LINES}"),
            "from_outside": col("opens"),
            "from_inside": expr("stays OR opens AND NOT closes"),
        }
    )
    block_keys = ["file_name", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("ingest_seq")
    file_window = Window.partitionBy("file_name").orderBy("block")
    states = _compose_transitions(states, block_window)
    block_transitions = states.groupBy(*block_keys).agg(
        *(max_by(name, "ingest_seq").alias(name) for name in _END_STATE_COLUMNS)
    )
    block_start_states = _compose_transitions(block_transitions, file_window).select(
        *block_keys, lag("from_outside", 1, False).over(file_window).alias("entered")
    )

    line_start_states = states.withColumns(
        {
            name: lag(name, 1, start_state).over(block_window)
            for name, start_state in _END_STATE_COLUMNS.items()
        }
    )
    is_continuation = expr(
        "if(entered, from_inside, from_outside) AND (stays OR closes)"
    )
    states = line_start_states.join(block_start_states, block_keys).withColumn(
        "continues", is_continuation
    )
    boundaries = materialize(
        states.filter("if(continues, closes, opens)").select("ingest_seq", "continues")
    )
    closed_spans = with_previous_row(boundaries, ["ingest_seq"], ["ingest_seq"]).filter(
        "continues"
    )
    return closed_spans.selectExpr(
        "previous.ingest_seq AS record", "ingest_seq AS last"
    )


def _compose_transitions(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Replace each transition's two end states (true = inside quotes) with the cumulative ones over the window.

    A transition either sets the state to a constant, preserves it or toggles it. The cumulative state is
    that of the last constant transition (or the start state if none), flipped once per subsequent toggle.
    """
    toggle_count = count_if(expr("from_outside AND NOT from_inside")).over(order)
    last_constant = last(
        expr("if(from_outside = from_inside, from_outside != swapped, NULL)"), True
    ).over(order)
    end_states = {
        name: coalesce("fixed", lit(start_state)) != col("swapped")
        for name, start_state in _END_STATE_COLUMNS.items()
    }
    return (
        transitions.withColumn("swapped", toggle_count % 2 == 1)
        .withColumn("fixed", last_constant)
        .withColumns(end_states)
    )


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
