"""Lab-configurable settings and their defaults."""

from dataclasses import dataclass

# Latency thresholds, in milliseconds, at which reports look up the load on a curve.
THRESHOLDS = (1, 2, 3, 4)

# Read percentages that campaigns typically test.
READ_RATIOS = (100, 70, 50, 30, 0)

# Colours of the curves in a chart, in order of use.
PALETTE = ("blue", "red", "green", "gold", "purple")

# Maximum attempts per target when a campaign's own retry limit is unknown.
MAX_RETRIES = 3

# Defaults for campaign settings missing from the report tree. Durations are in seconds.
CAMPAIGN_DEFAULTS = {
    "test_mode": "auto",
    "merge_mode": "rename",
    "storage_type": "clustered",
    "server_count": 8,
    "server_threads": 512,
    "test_duration": 300,
    "test_warmup": 30,
    "cooldown_wait": 60,
    "max_retry": MAX_RETRIES,
    "inc_iops_start": 10_000,
    "inc_iops_step": 10_000,
    "dedup_ratios": [1, 3, 5],
    "compression_ratios": [1, 3, 5],
    "read_ratios": list(READ_RATIOS),
    "random_block_sizes": [4, 8, 16, 32],
    "sequential_block_sizes": [32, 64, 128],
    "scenario_list": [],
    "cutoff_latency": list(THRESHOLDS),
}


@dataclass(frozen=True)
class SamplingRules:
    """Parameters that control load selection in an adaptive sweep.

    Attributes:
        min_tests: Minimum number of tests a sweep aims to run.
        max_tests: Number of tests after which a sweep stops refining.
        overshoot_pct: Percentage above the maximum load for the overshoot probe; 0 disables it.
        floor_iops: Lower bound when halving the load.
        descent_pct: Halving continues while latency improves by more than this percentage.
        gap_ms: Latency gaps smaller than this are not refined once ``min_tests`` is exceeded.
    """

    min_tests: int = 10
    max_tests: int = 20
    overshoot_pct: float = 5
    floor_iops: int = 100
    descent_pct: float = 5
    gap_ms: float = 20

    def __post_init__(self) -> None:
        if not 0 < self.min_tests <= self.max_tests:
            raise ValueError("min_tests must be positive and at most max_tests")
        if self.floor_iops < 1:
            raise ValueError("floor_iops must be at least 1")


@dataclass(frozen=True)
class FitRules:
    """Parameters that control polynomial curve fitting.

    Attributes:
        max_degree: Highest polynomial degree to try; the lowest is 2.
        max_error: A fit is plotted only if its squared error is below this threshold.
        grid_size: Number of evenly spaced loads at which the error is evaluated.
    """

    max_degree: int = 10
    max_error: float = 100
    grid_size: int = 100

    def __post_init__(self) -> None:
        if self.max_degree < 2 or self.grid_size < 2:
            raise ValueError("max_degree and grid_size must be at least 2")
