"""Exact incremental aggregation of late or duplicate rows, with cost proportional to batch size.

Raw rows are not stored. Each batch writes only *partial aggregates*: counts, sums, minima and
maxima of its new rows, each with a bitmap of the row numbers it covers. Later batches use the
bitmaps to deduplicate rows, and a group's final aggregates are computed by merging its partials.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.functions.sql import alias_columns, literal, struct
from kneepoint.functions.times import interval_to_seconds
from kneepoint.sinks import Output
from kneepoint.streaming.runner import StreamingJob

# An aggregate function and its input expression.
AggregateSpec = tuple[Literal["count", "count_if", "sum", "avg", "min", "max"], str]

_TIME_RANGE_COLUMNS = ["since", "until"]


class _TimeRanges:
    """A small set of time ranges covering every ``time_col`` value in the materialized ``groups``.

    Timestamps are bucketed exponentially by their lag behind the latest one: under one hour, under
    two, under four and so on. This separates late rows from on-time rows and yields at most 18
    ranges for a ten-year backlog. Only the range bounds are collected to the driver.
    """

    def __init__(self, groups: DataFrame, time_col: str) -> None:
        def time_literal(time: str | None) -> str:
            return f"cast({literal(time) if time else 'NULL'} AS {dict(groups.dtypes)[time_col]})"

        self.groups = groups
        (latest,) = groups.selectExpr(f"string(max({time_col}))").first()
        self._lag = f"ceil(log2(1 + {interval_to_seconds(f'{time_literal(latest)} - {time_col}')} div 3600))"
        bound_exprs = [
            expr(f"string({function}({time_col}))") for function in ("min", "max")
        ]
        bounds = groups.groupBy(expr(self._lag)).agg(*bound_exprs).collect() or [
            (0, None, None)
        ]
        self._ends = {
            lag: (time_literal(start), time_literal(end)) for lag, start, end in bounds
        }

    def own(self) -> str:
        """Return SQL for a row's time range, as a struct of ``since`` and ``until``."""
        entries = (
            f"{lag}L, {struct(since=start, until=end)}"
            for lag, (start, end) in self._ends.items()
        )
        return f"map({', '.join(entries)})[{self._lag}]"

    def meet(self, since: str, until: str) -> str:
        """Return a SQL predicate testing whether ``since`` to ``until`` overlaps any range."""
        return " OR ".join(
            f"{until} >= {start} AND {since} <= {end}"
            for start, end in self._ends.values()
        )


class TimePartitionedTable:
    """An append-only table queried by ``time_col``, a mostly increasing time column.

    Each batch is partitioned by time range, with the bounds in the partition columns ``since``
    and ``until``. Spark prunes partitions that do not overlap the requested ranges, so a row that
    is days late requires scanning only the files for its own time, not those for the days between.
    """

    def __init__(self, output: Output, name: str, time_col: str) -> None:
        self._table = output.table(name, partition_by=_TIME_RANGE_COLUMNS)
        self._clock = time_col
        self._last: _TimeRanges | None = None

    def exists(self) -> bool:
        """Return whether any batch has been appended."""
        return self._table.exists()

    def append(self, df: DataFrame, groups: DataFrame, tag: str) -> None:
        """Append ``df``, whose rows must all belong to the materialized ``groups``."""
        with_range_df = df.selectExpr(
            "*", f"{self._stretches(groups).own()} AS _stretch"
        )
        self._table.append(with_range_df.select(*df.columns, "_stretch.*"), tag)

    def matching(self, groups: DataFrame) -> DataFrame:
        """Semi-join to the materialized ``groups`` on all its columns, including the time column."""
        time_ranges = self._stretches(groups)
        pruned_df = (
            self._table.read()
            .filter(time_ranges.meet(*_TIME_RANGE_COLUMNS))
            .drop(*_TIME_RANGE_COLUMNS)
        )
        in_range_df = pruned_df.filter(time_ranges.meet(self._clock, self._clock))
        return in_range_df.join(groups, groups.columns, "left_semi")

    def _stretches(self, groups: DataFrame) -> _TimeRanges:
        """Return the ranges of ``groups``, cached across a batch's lookup, append and read-back."""
        if self._last is None or self._last.groups is not groups:
            self._last = _TimeRanges(groups, self._clock)
        return self._last


class IncrementalAggregator:
    """Maintain the aggregates in ``figures`` per ``group`` over all distinct rows seen so far.

    Args:
        name: Name of the table that stores the partial aggregates.
        time_col: The time column in ``group``.
        identity: Deduplication key within a group. The last column is the row number.
        derived: Expressions for the ``group`` columns computed from the other group columns and
            ``identity``, excluding the row number. They are evaluated once per bitmap, so input
            rows need not contain them.
    """

    def __init__(
        self,
        stream: StreamingJob,
        name: str,
        group: Sequence[str],
        time_col: str,
        figures: Mapping[str, AggregateSpec],
        identity: Sequence[str] = ("file_name", "line_no"),
        derived: Mapping[str, str] | None = None,
    ) -> None:
        self._held = stream.held
        self._timeline = TimePartitionedTable(stream.output, name, time_col)
        self._group = list(group)
        *self._origin, self._number = identity
        self._derived = dict(derived or {})
        self._values = {name: value for name, (_, value) in figures.items()}
        self._partial, self._merged = {}, {}
        for name, (function, _) in figures.items():
            if function == "avg":
                self._partial |= {
                    f"{name}_sum": f"sum({name})",
                    f"{name}_count": f"count({name})",
                }
                self._merged[name] = f"try_divide(sum({name}_sum), sum({name}_count))"
            else:
                self._partial[name] = f"{function}({name})"
                self._merged[name] = (
                    f"{function if function in ('min', 'max') else 'sum'}({name})"
                )

    def add(self, df: DataFrame, tag: str) -> DataFrame:
        """Aggregate the unseen rows of the materialized ``df`` and return all groups in ``df``."""
        input_cols = [
            name for name in [*self._group, *self._origin] if name not in self._derived
        ]
        derived_exprs = ["*", *alias_columns(self._derived)]
        keyed_df = (
            df.select(input_cols).distinct().selectExpr(*derived_exprs)
            if self._derived
            else df
        )
        groups = self._held(keyed_df.select(self._group).distinct())
        # Each bitmap is one word covering 64 consecutive row numbers. Deduplicate before the shuffle.
        bitmap_keys = [*self._group, *self._origin, "word_no"]
        row_struct = struct(
            bit=f"shiftleft(1L, int({self._number} & 63))", **self._values
        )
        buckets_df = (
            df.withColumn("word_no", expr(f"shiftright({self._number}, 6)"))
            .groupBy(*input_cols, "word_no")
            .agg(expr(f"collect_set({row_struct}) AS members"))
            .selectExpr(*derived_exprs)
        )
        new_rows_expr = "members"
        if self._timeline.exists():
            existing_partials = self._timeline.matching(groups).groupBy(*bitmap_keys)
            buckets_df = buckets_df.join(
                existing_partials.agg(expr("bit_or(seen) AS seen")), bitmap_keys, "left"
            )
            new_rows_expr = (
                "filter(members, member -> member.bit & coalesce(seen, 0) = 0)"
            )
        partials_df = (
            buckets_df.selectExpr(*bitmap_keys, f"inline({new_rows_expr})")
            .groupBy(*bitmap_keys)
            .agg(expr("bit_or(bit) AS seen"), *map(expr, alias_columns(self._partial)))
        )
        self._timeline.append(partials_df, groups, tag)
        return groups

    def of(self, groups: DataFrame) -> DataFrame:
        """Return the merged aggregates for the materialized ``groups``, omitting empty groups."""
        partials_df = self._timeline.matching(groups)
        return partials_df.groupBy(*self._group).agg(
            *map(expr, alias_columns(self._merged))
        )
