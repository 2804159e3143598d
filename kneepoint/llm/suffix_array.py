"""Build a suffix array with longest common prefixes (LCP) by prefix doubling on DataFrames.

Each suffix has a rank *path*: an array that sorts in the same order as the prefix compared so far.
It starts as the first few symbols. Each pass pairs it with the path of the suffix that starts
right after that prefix, ranks the distinct pairs and appends the rank, doubling the prefix length.
A suffix is resolved once its pair is unique or it has been compared in full. A sequence is excluded
from later passes once all its suffixes are resolved, so one long repeat does not cause the whole
corpus to be reprocessed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.execution import materialize, without_broadcast
from kneepoint.functions.sql import FULL_PARTITION_FRAME, CUMULATIVE_FRAME, over
from kneepoint.llm.frames import with_row_index, with_monotonic_rank

_INITIAL_PREFIX_LENGTH = 8


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of the ``symbols`` column, arrays of longs keyed by a unique ``sequence``.

    Returns ``sequence``, the zero-based ``start``, the zero-based ``rank`` in sorted order (ties
    are broken by sequence) and ``lcp``, the length of the common prefix with the previous suffix
    in that order. ``sequences`` is read several times and should be materialized.
    """
    suffixes = with_row_index(
        _compute_rank_paths(sequences), ["path", "sequence"], "rank"
    )
    return _with_lcp(suffixes, sequences.select("sequence", "symbols"))


def _compute_rank_paths(sequences: DataFrame) -> DataFrame:
    prefix_length = _INITIAL_PREFIX_LENGTH
    suffixes = sequences.selectExpr(
        "*", "posexplode(symbols) AS (start, symbol)"
    ).selectExpr(
        "sequence",
        "start",
        "size(symbols) - start AS length",
        "get(symbols, start - 1) AS preceding",
        f"slice(symbols, start + 1, {prefix_length}) AS path",
        f"size(symbols) - start > {prefix_length} AS is_open",
        f"size(symbols) > {prefix_length} AS is_active",
    )
    resolved = []
    while not suffixes.filter("is_open").isEmpty():
        resolved.append(suffixes.filter("NOT is_active"))
        suffixes = materialize(
            _double_prefix_length(suffixes.filter("is_active"), prefix_length)
        )
        prefix_length *= 2
    return reduce(DataFrame.unionByName, resolved, suffixes).drop(
        "is_open", "is_active"
    )


def _double_prefix_length(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    paired = suffixes.selectExpr(
        "* EXCEPT (is_active)",
        f"coalesce(lead(path, {prefix_length}) {over(['sequence'], ['start'])}, array()) AS rest",
        f"max(is_open) {over(['sequence'], ['start'], FULL_PARTITION_FRAME)} AS is_active",
    )
    pair_columns = ["path", "rest"]
    pair_ranks = with_monotonic_rank(
        paired.filter("is_open").groupBy(*pair_columns).count(), pair_columns, "name"
    )
    extended = without_broadcast(paired.filter("is_open")).join(
        pair_ranks, pair_columns
    )
    extended = extended.withColumns(
        {
            "path": expr("array_append(path, name)"),
            "is_open": expr(f"count > 1 AND length > {2 * prefix_length}"),
        }
    )
    return extended.select(suffixes.columns).union(
        paired.filter("NOT is_open").select(suffixes.columns)
    )


def _with_lcp(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add ``lcp``. Paths give short values directly and bound the range to compare for long ones.

    If adjacent suffixes are also preceded by the same symbol, their common prefix ends at the same
    position as that of the suffix one symbol longer. Only the remaining *irreducible* values need a
    comparison, which takes O(n log n) symbols in total (Karkkainen, Manzini and Puglisi, 2009).
    """
    predecessors = suffixes.selectExpr(
        "rank + 1 AS rank", "struct(* EXCEPT (rank)) AS other"
    )
    matched_length = (
        f"shiftleft({_INITIAL_PREFIX_LENGTH}L, steps - {_INITIAL_PREFIX_LENGTH})"
    )
    pairs = materialize(
        suffixes.join(predecessors, "rank", "left")
        .withColumn(
            "steps", expr(f"coalesce({_lcp_length_expr('path', 'other.path')}, 0)")
        )
        .selectExpr(
            "sequence",
            "start",
            "rank",
            "other.sequence AS other_sequence",
            "other.start AS other_start",
            f"int(if(steps < {_INITIAL_PREFIX_LENGTH}, steps, least({matched_length}, length))) AS lcp",
            f"steps >= {_INITIAL_PREFIX_LENGTH} AND (preceding = other.preceding) IS NOT TRUE AS is_unsure",
        )
    )
    other_sequences = sequences.selectExpr("sequence AS other_sequence", "symbols")
    # The generator forces the slice to be evaluated early, so no row is copied with its full sequence.
    slice_expr = "explode(array(slice(symbols, start + lcp + 1, lcp))) AS ours"
    irreducible_lcps = (
        pairs.filter("is_unsure")
        .join(other_sequences, "other_sequence")
        .selectExpr(
            "* EXCEPT (symbols)", "slice(symbols, other_start + lcp + 1, lcp) AS theirs"
        )
        .join(without_broadcast(sequences), "sequence")
        .selectExpr("* EXCEPT (symbols)", slice_expr)
        .withColumn("lcp", expr(f"lcp + {_lcp_length_expr('ours', 'theirs')}"))
    )
    all_lcps = pairs.filter("NOT is_unsure").union(
        irreducible_lcps.select(pairs.columns)
    )
    running_max_end = (
        f"max(start + lcp) {over(['sequence'], ['start'], CUMULATIVE_FRAME)}"
    )
    return all_lcps.selectExpr(
        "sequence", "start", "rank", f"{running_max_end} - start AS lcp"
    )


def _lcp_length_expr(left: str, right: str) -> str:
    matches = f"zip_with({left}, {right}, (a, b) -> a <=> b)"
    return f"int(array_position(array_append({matches}, false), false)) - 1"
