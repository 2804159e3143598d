"""Helpers for building input rows and for reading and writing test tables."""

import os
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kneepoint.schema import TABLE_SCHEMAS

SCENARIO = "rand-bs4k-read100"
SCENARIO_FOLDER = f"dedup1_comp1/{SCENARIO}"
START = datetime(2025, 3, 1, 10)

_run_ids = count(1)


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def run(target, iops, resp_time=None, **overrides) -> dict:
    """Build a ``run_results`` row. IDs increase, so the row built last wins ``started_at`` ties."""
    return {
        "run_id": next(_run_ids),
        "campaign_id": 1,
        "dedup_ratio": 1,
        "compression_ratio": 1,
        "scenario": SCENARIO,
        "sweep_id": 1,
        "test_mode": "auto",
        "target_iops": str(target),
        "started_at": START,
        "loaded_at": START,
        "iops": iops,
        "resp_time": resp_time,
        **overrides,
    }


def make_curve_runs(*points: tuple, **overrides) -> list[dict]:
    """Build one run per ``(iops, resp_time)`` point, each with a distinct target."""
    return [run(target, *point, **overrides) for target, point in enumerate(points, 1)]


def make_campaign(campaign_id: int = 1, **overrides) -> dict:
    return {
        "campaign_id": campaign_id,
        "model_id": 1,
        "created_at": START,
        "test_mode": "auto",
        "merge_mode": "rename",
        "storage_type": "clustered",
        "server_count": 2,
        "server_threads": 64,
        "test_duration": 4,
        "test_warmup": 2,
        "cooldown_wait": 1,
        "max_retry": 3,
        "dedup_ratios": [1],
        "compression_ratios": [1],
        "read_ratios": [100],
        "random_block_sizes": [4],
        "sequential_block_sizes": [],
        "scenario_list": [],
        "cutoff_latency": [1],
        **overrides,
    }


def run_folder_path(
    target, timestamp: str = "20250301-100000", parent: str = SCENARIO_FOLDER
) -> str:
    scenario = parent.split("/")[1].split(".")[0]
    return f"{parent}/{scenario}-iops{target}_{timestamp}"


def make_report_file(
    folder: str, file_name: str, text: str | None, campaign_id: int = 1
) -> dict:
    return {
        "campaign_id": campaign_id,
        "folder": folder,
        "file_name": file_name,
        "received_at": START,
        "size_bytes": len((text or "").encode()),
        "file_text": text,
    }


def log_lines(folder: str, file_name: str, lines: list[str | None]) -> list[dict]:
    """Build one log row per line, with timestamps one second apart."""
    return [
        {
            "campaign_id": 1,
            "folder": folder,
            "file_name": file_name,
            "line_no": line_no,
            "logged_at": START + timedelta(seconds=line_no),
            "received_at": at_minute(60),
            "line_text": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def node_line(storage_iops, cpu=10) -> str:
    return f" {cpu}% 5 0 0 {storage_iops} 1 2 3 4 0 0 5s 90% 0% - - 20%" + " 0" * 13


def read_arrow_schema(table: str) -> pa.Schema:
    return pq.read_schema(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{table}.parquet"
    )


def append_table_file(folder, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, read_arrow_schema(table)), table_dir / file_name
    )
    # Streaming file sources order files by modification time, so each needs a distinct mtime.
    os.utime(
        table_dir / file_name, (0, START.timestamp() + len(list(table_dir.iterdir())))
    )


def write_tables(folder, **rows_by_table: list[dict]) -> str:
    for table in TABLE_SCHEMAS:
        append_table_file(folder, table, rows_by_table.pop(table, []))
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def read_rows(folder, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_tree(root) -> dict[str, bytes]:
    root = Path(str(root).removeprefix("file:"))
    return {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }
