"""Read text files with line numbers, regardless of how Spark's text source splits them."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kneepoint.folder import as_pattern
from kneepoint.functions.sql import literal
from kneepoint.operators import skew
from kneepoint.session import limit_listing_parallelism

_SCHEME_AND_HOST = r"\A[^/]*:(?://[^/]*)?"


def read_lines(
    spark: SparkSession, root: str, subpaths: Sequence[str], file_glob: str, marker: str
) -> DataFrame:
    """Read the lines of the files at or under ``subpaths`` whose names match ``file_glob``.

    Returns ``path`` relative to ``root``, ``modified_us``, a 1-based ``line_no``, ``line_text``,
    ``marked_before`` (the number of preceding lines containing ``marker``) and ``is_ended``
    (whether the line ends with a line feed, the only line terminator). Large files are numbered
    per input split, offset by the counts of the preceding splits.
    """
    reader = spark.read.schema("value string")
    with limit_listing_parallelism(spark):
        paths = [as_pattern(f"{root}/{subpath}") for subpath in subpaths]
        text_df = reader.text(
            paths, lineSep="\n", pathGlobFilter=file_glob, recursiveFileLookup=True
        )
    lines = text_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_size AS size_bytes",
        "unix_micros(_metadata.file_modification_time) AS modified_us",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS read_as",
        "value",
    )
    numbered_lines = skew.with_block_window_columns(
        lines,
        ["uri"],
        ["read_as"],
        "split",
        line_no=skew.position(),
        marked_before=skew.before("sum", f"int(contains(value, {literal(marker)}))"),
        bytes_before=skew.before("sum", "octet_length(value) + 1"),
    )
    encoded_path = (
        f"replace(regexp_replace(uri, {literal(_SCHEME_AND_HOST)}, ''), '+', '%2B')"
    )
    prefix_length = len(re.sub(_SCHEME_AND_HOST, "", root).rstrip("/") + "/")
    return numbered_lines.selectExpr(
        f"substring(url_decode({encoded_path}), {prefix_length + 1}) AS path",
        "modified_us",
        "line_no",
        "make_valid_utf8(value) AS line_text",
        "marked_before",
        "bytes_before + octet_length(value) < size_bytes AS is_ended",
    )
