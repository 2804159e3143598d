"""Expressions for a run's ``node_figures``, an array of ``(node, counter, value)`` metrics."""

from collections.abc import Sequence

from kneepoint.functions.sql import array, let, literal, struct

# Column names used for the node metrics in files, such as 01_cpu.
NODE_METRIC_NAMES = (
    "transform(node_figures, figure -> concat(figure.node, '_', figure.counter))"
)


def flatten_node_metrics(counters: Sequence[str]) -> str:
    """Flatten ``nodes``, an array of structs with ``node`` and the ``counters``, into metrics."""
    metrics = array(
        struct("n.node", counter=literal(name), value=f"n.{name}") for name in counters
    )
    return f"coalesce(flatten(transform(nodes, n -> {metrics})), array())"


def storage_summary_columns() -> dict[str, str]:
    """Return columns for a run's storage latency, mean node CPU load and non-null metric count."""
    cpu_loads = (
        "array_compact(filter(node_figures, figure -> figure.counter = 'cpu').value)"
    )
    total_load = "aggregate(loads, 0D, (total, load) -> total + load)"
    return {
        "storage_latency": "breakdown.storage_latency",
        "mean_cpu": let("loads", cpu_loads, f"try_divide({total_load}, size(loads))"),
        "node_values": "size(array_compact(node_figures.value))",
    }
