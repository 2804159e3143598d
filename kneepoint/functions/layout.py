"""Naming conventions for scenarios and report tree folders.

::

    dedup3_comp1/                                            ratio folder
      rand-bs4k-read70/                                      scenario folder
        rand-bs4k-read70-iops5000_20250301-101500/           run folder
      rand-bs4k-read70.001/                                  archived scenario folder

Names must match in full, because labs exclude a run from a report by renaming its folder.
"""

from kneepoint.functions.text import extract_group, full_match

_INTEGER = "(?:0|[1-9][0-9]{0,8})"
TARGET = f"(?:{_INTEGER}|max)"
STAMP = "[0-9]+-[0-9]+"
_RUN = rf"/\1-iops{TARGET}_{STAMP}"

SCENARIO = f"(?:rand|seq)-bs{_INTEGER}k-read{_INTEGER}"
ARCHIVE_SUFFIX = r"(?:\.[0-9]{3})"
OPTIONAL_SUBPATH = "(?s:/.*)?"
RATIO_FOLDER = f"dedup{_INTEGER}_comp{_INTEGER}"
SCENARIO_FOLDER = f"{RATIO_FOLDER}/({SCENARIO})"
RUN_FOLDER = SCENARIO_FOLDER + _RUN
RENAMED_RUN_FOLDER = RUN_FOLDER + "[^0-9/][^/]*"
RUN_FOLDER_OF_ANY_GENERATION = f"{SCENARIO_FOLDER}{ARCHIVE_SUFFIX}?{_RUN}"
NODE_LOG = r"-([0-9]+)_sysstat-x\.log\z"

SCENARIO_COLUMNS = ["random_sequential", "block_size_kb", "read_ratio"]

# Reports list random before sequential access, small blocks first and reads before writes.
REPORT_ORDER = ["random_sequential", "block_size_kb", "-read_ratio"]

IS_VALID_SCENARIO = full_match("scenario", SCENARIO)
IN_RUN_FOLDER = full_match("folder", RUN_FOLDER)


def _extract_int(text: str, pattern: str) -> str:
    return f"try_cast(nullif({extract_group(text, pattern)}, '') AS int)"


def format_scenario_name(
    access_pattern: str, block_size_kb: str, read_ratio: str
) -> str:
    """Build a scenario name from its components."""
    return f"concat({access_pattern}, '-bs', {block_size_kb}, 'k-read', {read_ratio})"


def parse_scenario(scenario: str = "scenario") -> dict[str, str]:
    """Extract the access pattern, block size and read ratio from a valid scenario name."""
    return {
        "random_sequential": f"substring_index({scenario}, '-', 1)",
        "block_size_kb": _extract_int(scenario, "-bs([0-9]+)k"),
        "read_ratio": _extract_int(scenario, "-read([0-9]+)"),
    }


def normalize_scenario(scenario: str = "scenario") -> str:
    """Replace underscores with hyphens in a manually entered scenario name."""
    return f"replace({scenario}, '_', '-')"


def iops_to_target(iops: str) -> str:
    """Convert requested IOPS to a target string; 0 means an unthrottled run (``max``)."""
    return f"if({iops} = 0, 'max', string({iops}))"


def parse_condition_folder(folder: str = "folder") -> dict[str, str]:
    """Extract the ratios and scenario from a path starting with a (possibly archived) scenario."""
    return {
        "dedup_ratio": _extract_int(folder, "dedup(-?[0-9]+)"),
        "compression_ratio": _extract_int(folder, "_comp(-?[0-9]+)"),
        "scenario": extract_group(folder, "/([^/.]+)"),
    }


def parse_run_folder(folder: str = "folder") -> dict[str, str]:
    """Extract the test condition, target IOPS and timestamp string from a run folder path."""
    return {
        **parse_condition_folder(folder),
        "target_iops": f"substring_index(substring_index({folder}, '-iops', -1), '_', 1)",
        "stamp": f"substring_index({folder}, '_', -1)",
    }


def generation(folder: str = "folder") -> str:
    """Extract the archive number of a path's scenario folder, or 0 if it is not archived."""
    suffix = _extract_int(folder, r"\A[^/]*/[^/.]*\.([0-9]{3})")
    return f"coalesce({suffix}, 0)"


def join_path(*segments: str) -> str:
    """Join path segments with slashes."""
    return f"concat_ws('/', {', '.join(segments)})"


# Directory paths derived from a row's key columns.
CAMPAIGN_DIR = "concat('campaign-', campaign_id)"
COMPARISON_DIR = "concat('comparison-', comparison_id)"
RATIO_DIR = "concat('dedup', dedup_ratio, '_comp', compression_ratio)"
SCENARIO_DIR = join_path(RATIO_DIR, "scenario")


def run_dir(stamp: str) -> str:
    """Build the run folder path from a row's condition and target columns."""
    return join_path(
        SCENARIO_DIR, f"concat(scenario, '-iops', target_iops, '_', {stamp})"
    )
