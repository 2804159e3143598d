"""Parse hand-written retest lists."""

from pyspark.sql import DataFrame

from kneepoint.functions.layout import SCENARIO, normalize_scenario, iops_to_target
from kneepoint.functions.sql import literal, over, struct
from kneepoint.functions.text import get_cell_by_header, full_match
from kneepoint.schema import RATIO_KEYS
from kneepoint.sources.results import parse_data_lines

PATTERN_HEADER = ["dedup_ratio", "compression_ratio", "scenario", "iops"]


def parse_pattern_lines(files: DataFrame) -> DataFrame:
    """Validate every data line of the retest lists and parse it into typed columns.

    Lines where ``is_valid`` is false keep only their raw ``line`` text. ``rebuild`` flags tests
    that need new test data because their ratios differ from those of the previous valid line.
    """
    dedup, compression, scenario, iops = (
        get_cell_by_header(literal(name)) for name in PATTERN_HEADER
    )
    integer_checks = [
        full_match(cell, "[0-9]{1,9}") for cell in (dedup, compression, iops)
    ]
    is_valid = " AND ".join(
        [*integer_checks, full_match(normalize_scenario(scenario), SCENARIO)]
    )
    retest_struct = struct(
        dedup_ratio=f"try_cast({dedup} AS int)",
        compression_ratio=f"try_cast({compression} AS int)",
        scenario=normalize_scenario(scenario),
        target_iops=iops_to_target(f"try_cast({iops} AS int)"),
    )
    ratios = struct(*RATIO_KEYS)
    file_window = over(["campaign_id", "is_valid"], ["row_no"])
    return (
        parse_data_lines(files, ["campaign_id", "saved_at"])
        .selectExpr(
            "* EXCEPT (header, cells)",
            f"inline(array(if({is_valid}, {retest_struct}, NULL)))",
        )
        .selectExpr("*", "scenario IS NOT NULL AS is_valid")
        .selectExpr(
            "*",
            f"if(is_valid, NOT ({ratios} <=> lag({ratios}) {file_window}), NULL) AS rebuild",
        )
    )
