"""Linear regression of storage node CPU usage on load, per storage model and scenario."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.execution import filter_without_pushdown
from kneepoint.functions import layout
from kneepoint.functions.sql import alias_columns
from kneepoint.operators.fleet import with_storage_model
from kneepoint.schema import FOLDER_KEYS

# At or below this slope, extrapolating to 100% CPU is not meaningful.
_MIN_SLOPE = 1e-9

_MOMENTS = {"sxx": ("x", "x"), "sxy": ("x", "y"), "syy": ("y", "y")}


def fit_cpu_cost_regression(samples: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Fit ``cpu`` to ``storage_iops`` (in thousands) by least squares and extrapolate to 100% CPU.

    Samples are pre-aggregated to per-run means and centred sums. Only these aggregates are joined
    with the campaigns, then pooled as within-run plus between-run variation.
    """
    run_aggregations = {
        "n": "count(*)",
        **{
            f"{func}_{var}": f"{func}({var})"
            for func in ("avg", "min", "max")
            for var in "xy"
        },
        **{name: f"regr_{name}(y, x)" for name in _MOMENTS},
    }
    run_stats = (
        samples.filter("storage_iops > 0 AND cpu IS NOT NULL")
        .selectExpr(*FOLDER_KEYS, "storage_iops / 1000 AS x", "cpu AS y")
        .groupBy(*FOLDER_KEYS)
        .agg(*map(expr, alias_columns(run_aggregations)))
    )
    pooled_aggregations = {
        "samples": "sum(n)",
        "varies": "min(min_x) < max(max_x) AND min(min_y) < max(max_y)",
        **{f"mean_{var}": f"sum(n * avg_{var}) / sum(n)" for var in "xy"},
        **{
            name: f"sum({name}) + {_between_run_sum_expr(*pair)}"
            for name, pair in _MOMENTS.items()
        },
    }
    iops_at_full_cpu = "(100 - base_cpu) / cpu_per_kiops * 1000"
    return (
        with_storage_model(
            filter_without_pushdown(run_stats, layout.IN_RUN_FOLDER), campaigns
        )
        .groupBy(
            "model_id",
            expr(f"{layout.parse_condition_folder()['scenario']} AS scenario"),
        )
        .agg(*map(expr, alias_columns(pooled_aggregations)))
        .filter("varies")
        .selectExpr("*", "try_divide(sxy, sxx) AS cpu_per_kiops")
        .selectExpr("*", "mean_y - cpu_per_kiops * mean_x AS base_cpu")
        .selectExpr(
            "model_id",
            "scenario",
            "samples",
            "base_cpu",
            "cpu_per_kiops",
            "try_divide(sxy * sxy, sxx * syy) AS r_squared",
            f"if(cpu_per_kiops > {_MIN_SLOPE}, {iops_at_full_cpu}, NULL) AS iops_at_full_cpu",
        )
    )


def _between_run_sum_expr(a: str, b: str) -> str:
    centred_sum = (
        f"sum(n * avg_{a} * avg_{b}) - sum(n * avg_{a}) * sum(n * avg_{b}) / sum(n)"
    )
    return f"if(count(*) = 1, 0, {centred_sum})"
