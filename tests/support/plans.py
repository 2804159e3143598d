"""Helpers for inspecting Spark physical plans and detecting operators that do not scale."""

import re
from collections import Counter

from pyspark.sql import DataFrame

_FORBIDDEN_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
]
_ROW_EXPANSION_PATTERN = re.compile(
    r"Generate (?!\w+\((transform\()?array\()|MapInArrow"
)


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no operators that scale poorly.

    Rejects Cartesian and nested loop joins, single-partition stages, row-at-a-time Python UDFs
    and broadcasts of exploded rows.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in _FORBIDDEN_OPERATORS if operator in plan], plan
    broadcast_depth = None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if broadcast_depth is not None and depth > broadcast_depth:
            assert not _ROW_EXPANSION_PATTERN.search(line), plan
        else:
            broadcast_depth = depth if "BroadcastExchange" in line else None


def count_table_scans(df: DataFrame) -> Counter:
    """Count how many times the plan scans each input table."""
    paths = (
        scan.relation().location().rootPaths().head().getName()
        for scan in _get_scan_nodes(df)
    )
    return Counter(name.removesuffix(".parquet") for name in paths)


def count_scanned_files(df: DataFrame, below: str) -> int:
    """Count the files scanned under the ``below`` directory after partition pruning."""
    scans = (
        scan
        for scan in _get_scan_nodes(df)
        if below in str(scan.relation().location().rootPaths())
    )
    return sum(scan.selectedPartitions().totalNumberOfFiles() for scan in scans)


def get_pushed_filters(df: DataFrame) -> str:
    """Return the predicates pushed down to the Parquet scans."""
    return " ".join(
        scan.metadata().apply("PushedFilters") for scan in _get_scan_nodes(df)
    )


def _get_scan_nodes(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    return [
        node
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]
