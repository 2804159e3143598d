"""Helpers for reading the tables and files in a job's output directory."""

import csv

from kneepoint.sinks import Output
from tests.support.compare import to_records
from tests.support.rows import read_tree


def read_stored_rows(spark, output_dir: str, table: str) -> list[dict]:
    """Read the current rows of an output table."""
    return to_records(Output(spark, output_dir).table(table).read())


def published(spark, output_dir: str, tree: str) -> dict[str, bytes]:
    """Read the current version of a published file tree, keyed by relative path."""
    return read_tree(Output(spark, output_dir).files(tree).first().root)


def csv_rows(content: bytes) -> list[dict]:
    return list(csv.DictReader(content.decode().splitlines()))


def column(rows, name: str) -> list:
    """Return a column's values in ascending order, nulls last."""
    return sorted(
        (row[name] for row in to_records(rows)),
        key=lambda value: (value is None, value),
    )
