"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL."""

from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Context, Decimal, localcontext
from itertools import pairwise
from operator import itemgetter
from statistics import mean

from kneepoint.schema import CURVE_KEYS, SWEEP_KEYS
from kneepoint.settings import SamplingRules

_RUN_SORT_KEY = itemgetter("started_at", "run_id")


def group_rows(rows: list[dict], keys: list[str]) -> list[tuple[dict, list[dict]]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return [(dict(zip(keys, key)), group) for key, group in groups.items()]


def measured(run: dict) -> bool:
    return (run["iops"] or 0) > 0 and (run["resp_time"] or 0) > 0


def latest_by_target(runs: list[dict]) -> dict[str, dict]:
    return {run["target_iops"]: run for run in sorted(runs, key=_RUN_SORT_KEY)}


def curves(runs: list[dict]) -> list[tuple[dict, list[dict]]]:
    valid_runs = [
        run for run in runs if run["iops"] is not None and run["target_iops"] != "max"
    ]
    return [
        (key, list(latest_by_target(group).values()))
        for key, group in group_rows(valid_runs, CURVE_KEYS)
    ]


def group_adaptive_sweeps(runs: list[dict]) -> list[tuple[dict, dict[str, dict]]]:
    adaptive_runs = [run for run in runs if run["test_mode"] == "auto"]
    return [
        (key, latest_by_target(group))
        for key, group in group_rows(adaptive_runs, SWEEP_KEYS)
    ]


def round_load(load: float) -> int:
    context = Context(prec=2 if load < 100_000 else 3, rounding=ROUND_HALF_EVEN)
    return int(context.plus(Decimal(repr(load))))


def find_widest_gap(
    sorted_runs: list[dict], metric: str
) -> tuple[float, dict, dict, int]:
    """Return the width, endpoints and rounded IOPS midpoint of the widest gap (first on ties)."""
    low, high = max(
        pairwise(sorted_runs), key=lambda pair: abs(pair[1][metric] - pair[0][metric])
    )
    midpoint = round_load((high["iops"] - low["iops"]) / 2 + low["iops"])
    return abs(high[metric] - low[metric]), low, high, midpoint


def _iter_sweep_targets(seen: dict[str, dict], rules: SamplingRules):
    """Yield a sweep's (phase, target) pairs. The caller must add each result to ``seen``."""
    yield "seed", "max"
    if not measured(seen["max"]):
        return
    load = round_load(seen["max"]["iops"])
    for seed in dict.fromkeys(
        [load, round_load(load * (1 + rules.overshoot_pct / 100))]
    ):
        yield "seed", str(seed)
    for _ in range(rules.min_tests - len(seen)):
        previous = seen[str(load)]
        load = max(rules.floor_iops, round_load(load / 2))
        if str(load) in seen:
            break
        yield "descend", str(load)
        if not (measured(previous) and measured(current := seen[str(load)])):
            break
        latency_drop = (previous["resp_time"] - current["resp_time"]) / previous[
            "resp_time"
        ]
        if latency_drop * 100 <= rules.descent_pct:
            break
    test_limits = {
        ("bisect", "resp_time"): rules.max_tests,
        ("fill", "iops"): rules.min_tests,
    }
    for (phase, metric), limit in test_limits.items():
        for _ in range(limit - len(seen)):
            valid_runs = sorted(filter(measured, seen.values()), key=itemgetter("iops"))
            if len(valid_runs) < 2:
                break
            width, _, _, midpoint = find_widest_gap(valid_runs, metric)
            if str(midpoint) in seen or (
                len(seen) > rules.min_tests and width < rules.gap_ms
            ):
                break
            yield phase, str(midpoint)


def replay(runs: list[dict], rules: SamplingRules = SamplingRules()) -> list[dict]:
    steps = []
    for sweep, results in group_adaptive_sweeps(runs):
        seen = {}
        for step_no, (phase, target) in enumerate(_iter_sweep_targets(seen, rules), 1):
            seen[target] = results.get(target, {"run_id": None})
            step = {"step_no": step_no, "phase": phase, "target_iops": target}
            steps.append(sweep | step | {"run_id": seen[target]["run_id"]})
            if target not in results:
                break
    return steps


def next_targets(
    runs: list[dict], rules: SamplingRules = SamplingRules()
) -> list[dict]:
    rows = []
    for sweep, steps in group_rows(replay(runs, rules), SWEEP_KEYS):
        last_step = steps[-1]
        if last_step["run_id"] is None:
            state = (
                "measure",
                last_step["phase"],
                last_step["target_iops"],
                len(steps) - 1,
            )
        else:
            state = "no_max" if len(steps) == 1 else "complete", None, None, len(steps)
        rows.append(
            sweep
            | dict(zip(["sweep_state", "phase", "next_target", "tests_done"], state))
        )
    return rows


def descent_stops(runs: list[dict]) -> list[dict]:
    def get_stop_reason(results: dict, loads: list[int]) -> str | None:
        latencies = [results.get(str(load), {}).get("resp_time") for load in loads]
        if len(set(loads)) < len(loads):
            return "floor"
        if str(loads[-1]) not in results:
            return "unmeasured"
        if not measured(results[str(loads[-1])]):
            return "failed"
        if (
            len(loads) > 1
            and (latencies[-2] - latencies[-1]) / latencies[-2] * 100 <= 5
        ):
            return "flat"
        return None

    rows = []
    for sweep, results in group_adaptive_sweeps(runs):
        if "max" in results and measured(results["max"]):
            loads = [round_load(results["max"]["iops"])]
            while not get_stop_reason(results, loads):
                loads.append(max(100, round_load(loads[-1] / 2)))
            valid_runs = [
                run
                for t, run in results.items()
                if t in map(str, loads) and measured(run)
            ]
            stop = {
                "halvings": len(loads) - 1,
                "last_target": loads[-1],
                "stop_reason": get_stop_reason(results, loads),
                "lowest_resp_time": min(
                    (run["resp_time"] for run in valid_runs), default=None
                ),
            }
            rows.append(sweep | stop)
    return rows


def largest_gaps(runs: list[dict]) -> list[dict]:
    rows = []
    for sweep, group in group_rows(runs, SWEEP_KEYS):
        results = latest_by_target(group)
        valid_runs = sorted(
            filter(measured, results.values()),
            key=lambda r: (r["iops"], _RUN_SORT_KEY(r)),
        )
        for kind, metric in {"latency": "resp_time", "load": "iops"}.items():
            if len(valid_runs) > 1:
                width, low, high, midpoint = find_widest_gap(valid_runs, metric)
                bounds = {"from_iops": low["iops"], "to_iops": high["iops"]}
                split = {
                    "midpoint": midpoint,
                    "already_tried": str(midpoint) in results,
                }
                rows.append(sweep | {"gap_kind": kind, "gap": width} | bounds | split)
    return rows


def alerts(
    runs: list[dict], campaigns: list[dict], fixed_step_plan: list[dict]
) -> set[tuple]:
    """Return a (campaign ID, sweep ID, reason, target, type) tuple for each expected alert."""
    retry_limits = {
        campaign["campaign_id"]: campaign["max_retry"] for campaign in campaigns
    }
    runs = list(
        {
            run["run_id"]: run for run in runs if run["campaign_id"] in retry_limits
        }.values()
    )
    expected_alerts = set()

    def add_alert(sweep: dict, reason: str, alert_type: str) -> None:
        target = sweep.get("target_iops", "")
        expected_alerts.add(
            (sweep["campaign_id"], sweep["sweep_id"], reason, target, alert_type)
        )

    for key, attempts in group_rows(runs, [*SWEEP_KEYS, "target_iops"]):
        if len(attempts) >= retry_limits[key["campaign_id"]] and all(
            (r["iops"] or 0) <= 0 for r in attempts
        ):
            add_alert(key, "retry_exceeded", "WARNING")
            if key["target_iops"] == "max":
                add_alert(key, "no_max_performance", "ERROR")
    for sweep, steps in group_rows(
        [s for s in replay(runs) if s["run_id"] is not None], SWEEP_KEYS
    ):
        if sum(step["phase"] in ("seed", "descend") for step in steps) == 10:
            add_alert(sweep, "lower_range_unexplored", "INFO")
        if len(steps) == 20:
            add_alert(sweep, "changes_unexplored", "INFO")
    for sweep in next_targets(runs):
        if sweep["sweep_state"] == "complete":
            add_alert(sweep, "scenario_complete", "REPORT")
    for sweep, steps in group_rows(fixed_step_plan, SWEEP_KEYS):
        if all(step["attempted"] for step in steps):
            add_alert(sweep, "scenario_complete", "REPORT")
    return expected_alerts


def downsample_runs(runs: list[dict]) -> list[dict]:
    def select_points(segment: list[dict], depth: int) -> list[tuple[dict, int]]:
        (x0, y0), *interior, (x1, y1) = map(itemgetter("iops", "resp_time"), segment)
        errors = [
            round(abs(y - (y0 + (y1 - y0) * (x - x0) / (x1 - x0))) / y, 9)
            for x, y in interior
        ]
        if max(errors, default=0) <= 0.05:
            return []
        split = errors.index(max(errors)) + 1
        child_points = select_points(segment[: split + 1], depth + 1) + select_points(
            segment[split:], depth + 1
        )
        return [(segment[split], depth), *child_points]

    rows = []
    for key, points in curves(runs):
        by_load = {
            p["iops"]: p for p in sorted(filter(measured, points), key=_RUN_SORT_KEY)
        }
        curve = [by_load[load] for load in sorted(by_load)]
        endpoints = [(end, 0) for end in curve[:1] + curve[1:][-1:]]
        for point, depth in endpoints + (
            select_points(curve, 1) if len(curve) > 2 else []
        ):
            values = {
                name: point[name]
                for name in ("target_iops", "run_id", "iops", "resp_time")
            }
            rows.append(key | values | {"depth": depth})
    return rows


def knots(points: list[dict]) -> list[tuple[float, float]]:
    groups = group_rows(
        [point for point in points if point["resp_time"] is not None], ["iops"]
    )
    return sorted(
        (key["iops"], mean(p["resp_time"] for p in group)) for key, group in groups
    )


def fit_best_polynomial(points: list[dict]) -> tuple[int, float, list[float]]:
    """Return the degree, squared error and grid values of the best polynomial fit.

    Uses orthogonal polynomials with 80-digit precision.
    """
    with localcontext(prec=80):
        pairs = [
            (p["iops"], p["resp_time"]) for p in points if p["resp_time"] is not None
        ]
        xs, ys = ([Decimal(value) for value in values] for values in zip(*pairs))
        knot_points = [(Decimal(x), Decimal(y)) for x, y in knots(points)]
        grid = [
            min(min(xs) + (max(xs) - min(xs)) * step / 99, max(xs))
            for step in range(100)
        ]
        interpolated = []
        for x in grid:
            (x0, y0), (x1, y1) = next(
                (a, b) for a, b in pairwise(knot_points) if x <= b[0]
            )
            interpolated.append(y0 + (y1 - y0) * (x - x0) / (x1 - x0))

        def project_onto(values: list, direction: list) -> list:
            direction_at_xs = direction[: len(xs)]
            coeff = sum(a * b for a, b in zip(values, direction_at_xs)) / sum(
                b * b for b in direction_at_xs
            )
            return [coeff * value for value in direction]

        basis, fitted, fits = [], [0] * len(grid), []
        for degree in range(min(10, len(knot_points) - 1) + 1):
            term = [x ** degree if degree else Decimal(1) for x in xs + grid]
            for basis_vector in basis:
                term = [a - b for a, b in zip(term, project_onto(term, basis_vector))]
            basis.append(term)
            fitted = [a + b for a, b in zip(fitted, project_onto(ys, term)[len(xs) :])]
            error = float(sum((a - b) ** 2 for a, b in zip(fitted, interpolated)))
            fits.append((degree, error, [float(value) for value in fitted]))
    min_error = min(error for _, error, _ in fits[2:])
    return next(fit for fit in fits[2:] if fit[1] <= min_error + 1e-9)
