"""Parse node log and latency log lines into typed per-second samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.functions import text
from kneepoint.functions.layout import NODE_LOG
from kneepoint.functions.sql import alias_columns, all_not_null, array, literal, struct
from kneepoint.schema import (
    COUNTERS,
    FILE_KEYS,
    LATENCIES,
    NODE_FIELDS,
    PERCENT_COUNTERS,
)

IS_NODE_LOG = f"file_name RLIKE {literal(NODE_LOG)}"
NODE_NUMBER_EXPR = text.extract_group("file_name", NODE_LOG)

# Substrings that distinguish sample lines from banners and headers.
NODE_SAMPLE_MARKER = "%"
LATENCY_SAMPLE_MARKER = "total-"
IS_NODE_SAMPLE = f"contains(line_text, '{NODE_SAMPLE_MARKER}')"
IS_LATENCY_SAMPLE = f"contains(line_text, '{LATENCY_SAMPLE_MARKER}')"

LINES_PER_BLOCK = 1024

# Bitmap of line numbers, 64 per word. The bit count of the union is an exact distinct count,
# and shuffles one row where COUNT(DISTINCT) would shuffle 64.
LINE_BITMAP_INDEX = "shiftright(line_no, 6)"
LINE_BIT_MASK = "shiftleft(1L, line_no & 63)"

# Extract up to this many fields individually; beyond that, splitting the whole line is cheaper.
_FEW_FIELDS_THRESHOLD = 4

_STORAGE_LATENCY = text.parse_latency_field("line_text", 1)


def parse_node_lines(lines: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Filter to the sample lines of numbered node logs, adding ``node`` and a few ``counters``.

    Does not deduplicate. Supports streaming DataFrames.
    """
    counter_exprs = {
        name: text.parse_number_field(
            "line_text", NODE_FIELDS.index(name), _unit_suffix(name)
        )
        for name in counters
    }
    samples = lines.filter(f"{IS_NODE_SAMPLE} AND {IS_NODE_LOG}")
    return samples.selectExpr(
        "*", f"{NODE_NUMBER_EXPR} AS node", *alias_columns(counter_exprs)
    )


def parse_latency_lines(lines: DataFrame) -> DataFrame:
    """Filter to the sample lines of latency logs, adding ``storage_latency``.

    Does not deduplicate. Supports streaming DataFrames.
    """
    return lines.filter(IS_LATENCY_SAMPLE).selectExpr(
        "*", f"{_STORAGE_LATENCY} AS storage_latency"
    )


def node_samples(
    lines: DataFrame, counters: Sequence[str] = COUNTERS, timed: bool = False
) -> DataFrame:
    """Return deduplicated node samples with file keys, ``line_no``, ``node`` and ``counters``.

    Set ``timed`` to include ``logged_at``.
    """
    time_columns = ["logged_at"] if timed else []
    if len(counters) <= _FEW_FIELDS_THRESHOLD:
        return distinct_lines(
            parse_node_lines(lines, counters),
            [*time_columns, *counters],
            node=NODE_NUMBER_EXPR,
        )
    deduped_lines = distinct_lines(
        parse_node_lines(lines, ()), [*time_columns, "line_text"], node=NODE_NUMBER_EXPR
    )
    return with_counters(deduped_lines, counters)


def with_counters(lines: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Replace each node sample's ``line_text`` with parsed ``counters``. Suited to many counters."""
    raw_values = array(
        f"replace(get(fields, {NODE_FIELDS.index(name)}), '{_unit_suffix(name)}', '')"
        for name in counters
    )
    return (
        lines.selectExpr(
            "* EXCEPT (line_text)", f"{text.fields('line_text')} AS fields"
        )
        .selectExpr("* EXCEPT (fields)", f"{raw_values} AS texts")
        .selectExpr("* EXCEPT (texts)", f"{text.parse_numbers('texts')} AS parsed")
        .selectExpr("* EXCEPT (parsed)", *_array_to_columns("parsed", counters))
    )


def latency_samples(lines: DataFrame, timed: bool = False) -> DataFrame:
    """Return deduplicated latency samples with file keys, ``line_no``, ``policy_name`` and latencies.

    Set ``timed`` to include ``logged_at``.
    """
    time_columns = ["logged_at"] if timed else []
    return with_latencies(
        distinct_lines(lines.filter(IS_LATENCY_SAMPLE), [*time_columns, "line_text"])
    )


def with_latencies(lines: DataFrame) -> DataFrame:
    """Replace each latency sample's ``line_text`` with ``policy_name`` and all latency columns."""
    parse_exprs = {
        "policy_name": text.field("line_text", 0),
        "parsed": text.parse_latency_fields("line_text", 1, len(LATENCIES)),
    }
    return lines.selectExpr(
        "* EXCEPT (line_text)", *alias_columns(parse_exprs)
    ).selectExpr("* EXCEPT (parsed)", *_array_to_columns("parsed", LATENCIES))


def get_active_latency_samples(lines: DataFrame, timed: bool = False) -> DataFrame:
    """Return deduplicated samples with a positive ``storage_latency``, omitting other latencies."""
    columns = ["logged_at", "storage_latency"] if timed else ["storage_latency"]
    return distinct_lines(parse_latency_lines(lines), columns).filter(
        "storage_latency > 0"
    )


def build_latency_timeline(lines: DataFrame) -> DataFrame:
    """Return each distinct latency log line's ``logged_at``, ``is_sample`` and ``storage_latency``."""
    column_exprs = {
        "is_sample": IS_LATENCY_SAMPLE,
        "storage_latency": f"if({IS_LATENCY_SAMPLE}, {_STORAGE_LATENCY}, NULL)",
    }
    return distinct_lines(lines, ["logged_at", *alias_columns(column_exprs)])


def group_lines_into_blocks(
    lines: DataFrame, columns: Sequence[str], predicate: str = "true"
) -> DataFrame:
    """Collect ``columns`` of the distinct lines matching ``predicate``, per file and ``line_block``.

    Lines are shuffled in blocks of consecutive line numbers. Duplicates are dropped map-side, the
    long file key is sent once per block, and a block's lines stay in one partition, so per-run
    partial aggregation reduces them before the next shuffle. No group exceeds ``LINES_PER_BLOCK``
    lines, regardless of file size.
    """
    block_expr = f"floor(line_no / {LINES_PER_BLOCK}) AS line_block"
    line_expr = f"if({predicate}, {struct('line_no', *columns)}, NULL) AS line"
    return (
        lines.selectExpr(*FILE_KEYS, block_expr, line_expr)
        # Apply the null filters of downstream joins up front so all consumers reuse this shuffle.
        .filter(all_not_null([*FILE_KEYS, "line_block"]))
        .groupBy(*FILE_KEYS, "line_block")
        .agg(expr("collect_set(line) AS lines"))
    )


def distinct_lines(
    lines: DataFrame, columns: Sequence[str], **per_file_exprs: str
) -> DataFrame:
    """Deduplicate redelivered lines, keeping ``columns`` of each line.

    ``line_block`` is retained so callers can reuse :func:`group_lines_into_blocks` partitioning.
    """
    blocks = group_lines_into_blocks(lines, columns).selectExpr(
        "*", *alias_columns(per_file_exprs)
    )
    return blocks.selectExpr(*FILE_KEYS, "line_block", *per_file_exprs, "inline(lines)")


def _unit_suffix(counter: str) -> str:
    return "%" if counter in PERCENT_COUNTERS else ""


def _array_to_columns(array_expr: str, names: Sequence[str]) -> list[str]:
    return [f"get({array_expr}, {index}) AS {name}" for index, name in enumerate(names)]
