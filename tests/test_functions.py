from datetime import datetime
from random import Random

import pyarrow as pa
import pytest

from kneepoint.functions import layout, text, times
from kneepoint.functions.numeric import cutoff_column, round_load
from kneepoint.functions.sql import literal
from tests.support import brute_force
from tests.support.rows import run_folder_path


@pytest.fixture
def evaluate(spark):
    """Return a helper that maps each value of column ``v`` to the result of a SQL expression."""

    def evaluate_expression(expression: str, values) -> dict:
        df = spark.createDataFrame(pa.table({"v": list(values)}))
        return dict(df.selectExpr("v", expression).collect())

    return evaluate_expression


def test_loads_are_rounded_half_to_even(evaluate):
    expected = {
        262_500: 262_000,
        131_000: 131_000,
        100_500: 100_000,
        99_999: 100_000,
        65_500: 66_000,
        13_500: 14_000,
        12_500: 12_000,
        115: 120,
        105: 100,
        9.96: 10,
        2.55: 2,
        0: 0,
        1e300: None,
    }
    assert evaluate(round_load("v"), expected) == expected


def test_rounding_matches_decimal_arithmetic_near_ties(evaluate):
    rng = Random(1)
    ties = [
        (rng.randrange(10, 1000) + 0.5) * 10 ** rng.randrange(12) for _ in range(500)
    ]
    loads = [
        tie * factor for tie in ties for factor in (1, 1 + 2**-52, 1 - 2**-53, 1.05)
    ]
    expected = {load: brute_force.round_load(load) for load in loads}
    assert evaluate(round_load("v"), loads) == expected


def test_number_parsers_accept_only_finite_decimals(evaluate):
    expected = {"12": 12, "-1.": -1, "+.5": 0.5, "1E3": 1000}
    expected |= dict.fromkeys([None, "", "-", "NaN", "inf", "1,204.5"])
    expected |= dict.fromkeys(["5d", "0x1p3", "1e999", "1\n"])
    assert evaluate(text.number("v"), expected) == expected
    assert evaluate(text.parse_numbers("array('7', v)") + "[1]", expected) == expected
    assert evaluate(text.parse_number_field("concat('7 ', v)", 1), expected) == expected


def test_latencies_are_converted_to_milliseconds(evaluate):
    expected = {"500.00us": 0.5, "1.50ms": 1.5, "<1us": 0.001, "0ms": 0, "7s5ms": 5}
    expected |= dict.fromkeys(["412", "1.20s", "3.10MS", "1.2.5ms", ""])
    line = "concat(' 9ms ', v, '\\r')"
    assert evaluate(text.parse_latency_field(line, 1), expected) == expected
    assert (
        evaluate(f"get({text.parse_latency_fields(line, 1, 2)}, 0)", expected)
        == expected
    )


def test_last_line_can_be_blank(evaluate):
    expected = {
        "a\nb": "b",
        "a\nb\n": "b",
        "a\nb\n\n": "",
        "a\r\n": "a\r",
        "\n": "",
        "": "",
    }
    assert evaluate(text.last_line("v"), expected) == expected


def test_run_folder_pattern_requires_exact_match(evaluate):
    valid_path = run_folder_path(1000)
    renamed_paths = [
        valid_path + ".old",
        valid_path + "\n",
        valid_path.replace("dedup1", "dedup1.5"),
        valid_path.replace("read100/", "read100.001/"),
        valid_path.replace("read100-", "read70-"),
        valid_path.replace("-iops", "_iops"),
    ]
    expected = {valid_path: True, run_folder_path("max"): True} | dict.fromkeys(
        renamed_paths, False
    )
    assert evaluate(text.full_match("v", layout.RUN_FOLDER), expected) == expected


def test_timestamps_parse_and_format_within_dst_gap(evaluate):
    expected = {"20250309-023000": datetime(2025, 3, 9, 2, 30)}
    expected |= dict.fromkeys(
        ["20250230-101010", "20250101-240000", "20250101-101060", "1-2"]
    )
    assert evaluate(times.parse_stamp("v"), expected) == expected
    formatted = {"2025-03-09 02:30:00.999999": "20250309-023000"}
    assert (
        evaluate(times.format_stamp("cast(v AS timestamp_ntz)"), formatted) == formatted
    )


def test_sql_literals_preserve_special_characters(evaluate):
    special_chars = 'it\'s \\n ${spark.master} \\% "x"\n'
    assert evaluate(literal(special_chars), [1]) == {1: special_chars}


def test_cutoff_column_name_encodes_threshold():
    names = [cutoff_column(threshold) for threshold in (2, 2.0, 0.5, 100, 1e-7)]
    assert names == [
        f"cutoff_{digits}ms" for digits in ("2", "2", "0_5", "100", "0_0000001")
    ]
