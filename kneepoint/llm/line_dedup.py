"""Deduplicate repeated runs of lines using only DataFrame operations.

Lines are hashed to 64-bit ids. A line that occurs only once cannot be part of a duplicate run, so
documents are split at unique lines into *segments* of repeated lines. A suffix array is built over
the distinct segments, in which the occurrences of a run form a longest common prefix (LCP)
interval. All occurrences except the earliest are removed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, struct

from kneepoint.execution import materialize, without_broadcast
from kneepoint.functions.sql import (
    FULL_PARTITION_FRAME,
    PRECEDING_ROWS_FRAME,
    literal,
    over,
)
from kneepoint.llm.frames import (
    DOCUMENT_KEY,
    select_with_document_key,
    drop_repeated_keys,
)
from kneepoint.llm.suffix_array import suffix_array
from kneepoint.operators.skew import (
    before,
    break_partitioning,
    lead_value,
    with_block_window_columns,
)

_WHITESPACE_LITERAL = literal(" \t\r\v\f")
_LINES_EXPR = "split(text, '\\n')"
_POSITION_KEY = [*DOCUMENT_KEY, "first"]
_BLOCK_SUFFIXES = 256


def find_repeated_line_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 40
) -> DataFrame:
    """Find runs of lines that duplicate an earlier run, as non-overlapping ranges.

    Returns the document key, the range's ``first`` and ``last`` line (zero-based, counting only
    non-blank lines), and the document's ``longest_run``. See :func:`dedup_lines` for which runs
    qualify.
    """
    segments = materialize(_stretches(docs)).filter(
        _meets_min_length(min_lines, min_chars)
    )
    distinct_segments = segments.groupBy("symbols", "sizes").agg(
        F.min(struct(*_POSITION_KEY)).alias("at")
    )
    distinct_segments = materialize(
        distinct_segments.selectExpr(
            "symbols", "sizes", "at.*", "monotonically_increasing_id() AS sequence"
        )
    )
    duplicate_segments = segments.join(
        distinct_segments, _POSITION_KEY, "left_anti"
    ).selectExpr(*_POSITION_KEY, "size(symbols) AS length", "size(symbols) AS maximal")
    runs = duplicate_segments.unionByName(
        _find_later_occurrences(distinct_segments, min_lines, min_chars)
    )
    # Every suffix of a repeated run is also repeated, so trim the overlap with preceding runs.
    window_spec = DOCUMENT_KEY, ["first", "length DESC"]
    return runs.selectExpr(
        *DOCUMENT_KEY,
        f"greatest(first, max(first + length) {over(*window_spec, PRECEDING_ROWS_FRAME)}) AS first",
        "first + length - 1 AS last",
        f"max(maximal) {over(*window_spec, FULL_PARTITION_FRAME)} AS longest_run",
    ).filter("first <= last")


def dedup_lines(docs: DataFrame, min_lines: int = 3, min_chars: int = 40) -> DataFrame:
    """Remove every run of lines that also occurs at an earlier start position in the corpus.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters. With
    ``min_lines=1`` every duplicate line is removed; the defaults preserve a lone closing brace, but
    also a short licence line. Earlier means a lower ``doc_id`` (nulls last, ties broken by a hash
    of the text) or an earlier line of the same document. Lines are compared after trimming
    whitespace. Blank lines do not interrupt a run and are never removed.

    Returns one row per input row with ``doc_id``, the remaining ``text``, the original ``n_lines``,
    ``n_removed``, and ``longest_run``, the line count of the longest repeated run from which any
    lines were removed. Null text stays null and has zero lines. Rows with the same id and text are
    treated as one document and get the same result. Other columns are ignored. Empty input returns
    an empty result. Long texts are never truncated, and only the lines of a single document are
    ever collected together.
    """
    runs = find_repeated_line_runs(docs, min_lines, min_chars)
    removals = (
        runs.selectExpr("*", "explode(sequence(first, last)) AS place")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set("place").alias("places"),
            F.max("longest_run").alias("longest_run"),
        )
    )
    non_blank_indices = (
        f"filter(numbers, n -> btrim(lines[n], {_WHITESPACE_LITERAL}) != '')"
    )
    retained_indices = (
        "array_except(numbers, transform(places, place -> filled[place]))"
    )
    deduped_text = rf"array_join(transform({retained_indices}, n -> lines[n]), '\n')"
    return (
        select_with_document_key(docs, "doc_id", "text")
        .join(without_broadcast(removals), DOCUMENT_KEY, "left")
        .selectExpr("*", f"{_LINES_EXPR} AS lines")
        .selectExpr(
            "*", "if(places IS NULL, NULL, sequence(0, size(lines) - 1)) AS numbers"
        )
        .selectExpr("*", f"{non_blank_indices} AS filled")
        .selectExpr(
            "doc_id",
            f"if(filled IS NULL, text, {deduped_text}) AS text",
            "bigint(coalesce(array_size(lines), 0)) AS n_lines",
            "bigint(coalesce(array_size(places), 0)) AS n_removed",
            "bigint(coalesce(longest_run, 0)) AS longest_run",
        )
    )


def _stretches(docs: DataFrame) -> DataFrame:
    """Split documents at unique lines into segments of line ids (``symbols``) and ``sizes``."""
    trimmed_lines = f"array_remove(transform({_LINES_EXPR}, line -> btrim(line, {_WHITESPACE_LITERAL})), '')"
    hashed_docs = materialize(
        select_with_document_key(
            docs.filter("text IS NOT NULL"), f"{trimmed_lines} AS lines"
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "transform(lines, line -> xxhash64(line)) AS symbols",
            "transform(lines, line -> length(line)) AS sizes",
        )
        .dropDuplicates(DOCUMENT_KEY)
    )
    lines = hashed_docs.selectExpr(
        *DOCUMENT_KEY, "posexplode(symbols) AS (place, symbol)"
    )
    unique_lines = drop_repeated_keys(lines, ["symbol"]).groupBy(*DOCUMENT_KEY)
    unique_lines = unique_lines.agg(expr("sort_array(collect_list(place)) AS places"))
    gaps_expr = """zip_with(
        array_prepend(places, -1), array_append(places, size(symbols)),
        (after, until) -> struct(after + 1 AS first, until - after - 1 AS length))"""
    return (
        hashed_docs.join(without_broadcast(unique_lines), DOCUMENT_KEY, "left")
        .withColumn("places", expr("coalesce(places, array())"))
        .withColumn("gaps", expr(f"filter({gaps_expr}, gap -> gap.length > 0)"))
        .selectExpr("*", "inline_outer(gaps)")
        .selectExpr(
            *_POSITION_KEY,
            "slice(symbols, first + 1, length) AS symbols",
            "slice(sizes, first + 1, length) AS sizes",
        )
        .filter("first IS NOT NULL")
    )


def _find_later_occurrences(
    segments: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return all but the earliest suffix of each LCP interval that shares a qualifying run.

    Intervals are only computed for depths up to ``min_lines``, since longer runs are made up of
    runs of those lengths.
    """
    suffix_starts = segments.selectExpr(
        "*", "posexplode(symbols) AS (start, symbol)"
    ).selectExpr(
        "sequence",
        "start",
        "symbol",
        "struct(_id, _digest, first + start AS first) AS at",
        f"slice(sizes, start + 1, {min_lines}) AS sizes",
    )
    suffixes = materialize(
        suffix_array(segments).join(
            without_broadcast(suffix_starts), ["sequence", "start"]
        )
    )
    depths = range(1, min_lines + 1)
    interval_starts = {
        f"opening{depth}": before("max", f"if(lcp < {depth}, rank, 0)")
        for depth in depths
    }
    block_expr = f"rank div {_BLOCK_SUFFIXES}"
    windowed = with_block_window_columns(
        suffixes,
        ["symbol"],
        ["rank"],
        block_expr,
        next_lcp=lead_value("lcp"),
        **interval_starts,
    )
    stack_args = ", ".join(
        f"{depth}, if(lcp < {depth}, rank, opening{depth})" for depth in depths
    )
    interval_members = materialize(
        windowed.selectExpr(
            "at",
            "lcp",
            "sizes",
            "greatest(lcp, next_lcp) AS maximal",
            f"stack({min_lines}, {stack_args}) AS (depth, opening)",
        )
        .filter("maximal >= depth")
        .withColumn("sizes", expr("slice(sizes, 1, depth)"))
        .filter(_meets_min_length(min_lines, min_chars))
        .drop("sizes")
    )
    interval_stats = interval_members.groupBy("depth", "opening").agg(
        expr("min(at) AS earliest"),
        expr("min(lcp) FILTER (WHERE lcp >= depth) AS length"),
    )
    duplicates = interval_members.join(
        break_partitioning(interval_stats), ["depth", "opening"]
    ).filter("at != earliest")
    return duplicates.select("at.*", "length", "maximal")


def _meets_min_length(min_lines: int, min_chars: int) -> str:
    """Build a SQL predicate on ``sizes`` that checks the line or character threshold for a run."""
    total_chars = "aggregate(sizes, 0L, (total, size) -> total + size)"
    return f"size(sizes) >= {min_lines} OR {total_chars} >= {max(min_chars, 1)}"
