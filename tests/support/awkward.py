"""Random test tables full of edge cases that are rare in real data.

Values have low cardinality, so ties and key collisions are frequent. All data is synthetic,
including the malformed text and the addresses.
"""

from datetime import datetime, timedelta
from random import Random

from kneepoint.schema import (
    CORE_HEADERS,
    LATENCIES,
    LATENCY_LOG,
    LEDGER_COUNTERS,
    METRICS,
)
from tests.support.rows import make_campaign, make_report_file, run, run_folder_path

# Shortly before the DST spring-forward transition in the test session's time zone.
_BEFORE_DST_GAP = datetime(2025, 3, 9, 1, 59, 30)

_KNOWN_CAMPAIGN_IDS = [1, 2, 3, 4, 5, 6]
_CAMPAIGN_IDS = [1, 1, *_KNOWN_CAMPAIGN_IDS, 99]
_VALID_SCENARIOS = [
    "rand-bs4k-read100",
    "rand-bs4k-read9",
    "rand-bs16k-read70",
    "seq-bs4k-read0",
]
_SCENARIOS = [
    *_VALID_SCENARIOS * 3,
    "rand_bs4k_read100",
    "rand-bs04k-read0",
    "seq-bs4k-read0\n",
    "",
]
_TARGETS = "max max 0 100 0100 120 200 300 400 420 600 800 840".split()
_LOADS = [None, -5, 0, 100, 100, 200, 250.5, 400, 400, 800, 805]
_LATENCIES_MS = [None, -1, 0, 0.25, 0.5, 1, 1, 1.5, 2, 2, 3, 4, 7.5, 150]
_VALID_NUMBERS = "0 1 2 3. .5 +4 100 100 1e2 250.5 400 -7 0.0 007".split()
_INVALID_NUMBERS = [*"- n/a NaN inf 5d 0x1p3 1e999 1.2.5 . ٣".split(), "\f5", "9" * 400]
_RUN_TIMESTAMPS = [
    f"20250309-0{time}" for time in ("15930", "22930", "23000", "32930")
] * 3
_RUN_TIMESTAMPS += [
    "20250230-101010",
    "20250309-240000",
    "20250309-101060",
    "1-2",
    "2025039-101010",
]
_MESSAGE_TYPES = [
    "START",
    "resume",
    "SUSPEND",
    "Finish",
    "REPORT",
    "WARNING",
    "error",
    "ERROR",
    "ERROR ",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. The output is deterministic for a given seed."""
    rng = Random(seed)
    folders = [(rng.choice(_CAMPAIGN_IDS), _folder(rng)) for _ in range(220)]
    node_logs = ["a-01_sysstat-x.log", "b-01_sysstat-x.log", "a-2_sysstat-x.log"] * 2
    node_logs += ["a_sysstat-x.log", "a-01_sysstat-M.log", "a-01_sysstat-x.log.1"]
    return {
        "storage_models": [
            {"model_id": n, "model_name": f"Model {n}"} for n in (1, 2, 3, 4)
        ],
        "campaigns": [
            _random_campaign(rng, campaign_id) for campaign_id in _KNOWN_CAMPAIGN_IDS
        ],
        "run_results": _shuffle_with_duplicates(
            rng, [_random_run(rng, i) for i in range(900)]
        ),
        "report_files": _files(rng, folders),
        "node_log_lines": _random_log_rows(
            rng, folders[:20], node_logs, _random_node_line
        ),
        "latency_log_lines": _random_log_rows(
            rng, folders[5:25], [LATENCY_LOG, "other.log"], _random_latency_line
        ),
        "pattern_files": [
            _pattern_file(rng, campaign_id)
            for campaign_id in [*_KNOWN_CAMPAIGN_IDS, 99]
        ],
        "checkpoints": [_random_checkpoint(rng, i) for i in range(30)],
        "comparison_entries": [
            row for i in range(14) for row in _random_comparison(rng, i)
        ],
        "messages": _shuffle_with_duplicates(
            rng, [_random_message(rng, i) for i in range(50)]
        ),
        "channels": [
            _random_channel(rng, n, s)
            for n in [*_KNOWN_CAMPAIGN_IDS, 99]
            for s in ("chat", "a/b", "")
        ],
    }


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: Random) -> datetime:
    seconds = rng.choice([0, 0, 0.25, 30])
    return _BEFORE_DST_GAP + timedelta(
        minutes=30 * rng.choice([0, 1, 1, 2, 3, 5, 50]), seconds=seconds
    )


def _random_choices(rng: Random, values: list, max_size: int = 3) -> list:
    return rng.choices(values, k=rng.choice([0, *[*range(1, max_size + 1)] * 3]))


def _random_numeric_token(rng: Random) -> str:
    return rng.choice(_VALID_NUMBERS if rng.random() < 0.85 else _INVALID_NUMBERS)


def _random_campaign(rng: Random, campaign_id: int) -> dict:
    return make_campaign(
        campaign_id,
        model_id=rng.choice([1, 1, 1, 2, 3, 4, 77, None]),
        created_at=_random_timestamp(rng),
        graph_title=rng.choice([None, "", "<b>R&D</b>", "性能 ${x} 100%"]),
        merge_mode=rng.choice(["rename", "rename", "merge", "Rename"]),
        storage_type=rng.choice(["clustered", "CLUSTERED", "Clustered", "general"]),
        server_count=rng.choice([0, 2, 2**30]),
        test_warmup=rng.choice([0, 3, 10]),
        max_retry=rng.choice([0, 1, 2, 3]),
        inc_iops_start=rng.choice([None, 0, 100, 200, 200, 5000]),
        inc_iops_step=rng.choice([None, 0, 100, 200, 200, 400]),
        dedup_ratios=_random_choices(rng, [1, 1, 2]),
        compression_ratios=_random_choices(rng, [1, 1, 3]),
        read_ratios=_random_choices(rng, [100, 100, 9, 0]),
        random_block_sizes=_random_choices(rng, [4, 4, 16, -1]),
        sequential_block_sizes=_random_choices(rng, [4, 64]),
        scenario_list=rng.choice([[], _random_choices(rng, _SCENARIOS, 5)]),
        cutoff_latency=_random_choices(rng, [0, 0.5, 1, 2, 2, 200], 4),
        upload_url=rng.choice(
            [None, "", "https://up.invalid/", "https://up.invalid/?f="]
        ),
        upload_prefix=rng.choice([None, "", "lab_"]),
    )


def _random_run(rng: Random, run_id: int) -> dict:
    def random_metrics(names: list[str]) -> dict:
        return {name: rng.choice([None, 0, 1, 2, 2, 100, 4096]) for name in names}

    nodes = [
        {"node": n, **random_metrics(LEDGER_COUNTERS)}
        for n in _random_choices(rng, ["01", "02", None], 4)
    ]
    return random_metrics(METRICS) | run(
        rng.choice(_TARGETS),
        rng.choice(_LOADS),
        rng.choice(_LATENCIES_MS),
        run_id=run_id,
        campaign_id=rng.choice(_CAMPAIGN_IDS),
        dedup_ratio=rng.choice([1] * 12 + [2, 2, 2, -1]),
        scenario=rng.choice(_SCENARIOS),
        sweep_id=rng.choice([1, 1, 1, 2, 2, 3, 4]),
        test_mode=rng.choice(["auto", "auto", "auto", "inc", "inc", "file"]),
        started_at=_random_timestamp(rng),
        loaded_at=datetime(2025, rng.choice([3, 4, 7]), 1)
        - timedelta(seconds=rng.choice([0, 1])),
        breakdown=rng.choice(
            [None, random_metrics(LATENCIES), dict.fromkeys(LATENCIES)]
        ),
        nodes=rng.choice([None, nodes, nodes]),
    )


def _folder(rng: Random) -> str:
    ratios = rng.choice(
        ["dedup1_comp1"] * 12 + ["dedup2_comp1", "dedup1.5_comp1", "dedup01_comp1"]
    )
    suffix = rng.choice([""] * 16 + [".000", ".001", ".001", ".003", ".0001", ".old"])
    scenario = f"{ratios}/{rng.choice(_VALID_SCENARIOS[:2])}{suffix}"
    path = run_folder_path(rng.choice(_TARGETS), rng.choice(_RUN_TIMESTAMPS), scenario)
    malformed_paths = [
        path + ".old",
        path + "/more",
        path.replace("-iops", "_iops"),
        path.upper(),
    ]
    return rng.choice([path] * 30 + [scenario] * 4 + [ratios, "", *malformed_paths])


def _join_lines(rng: Random, lines: list[str]) -> str:
    padded_lines = [
        line
        for text in lines
        for line in [*rng.choice([[]] * 8 + [[""], [" \t"]]), text]
    ]
    return rng.choice(["\n", "\r\n"]).join(padded_lines) + rng.choice(
        ["", "\n", "\n", "\r\n", "\n\n"]
    )


def _format_csv(rng: Random, header: list[str], rows: list[list[str]]) -> str:
    lines = [rng.choice([",", ",", " ,\t"]).join(cells) for cells in [header, *rows]]
    return rng.choice(["", "\ufeff"]) + _join_lines(rng, lines)


def _random_result_csv(rng: Random) -> str:
    column_names = [*CORE_HEADERS, "01_CPU", "IOPS", "cpu_sys_u", ""]
    header = ["iops", "resp_time", *rng.choices(column_names, k=rng.choice([0, 3, 12]))]
    rng.shuffle(header)
    widths = _random_choices(rng, [len(header)] * 6 + [1, len(header) + 2])
    rows = [[_random_numeric_token(rng) for _ in range(width)] for width in widths]
    return _format_csv(rng, header, rng.choice([rows] * 9 + [[[""] * len(header)]]))


def _join_fields(rng: Random, fields: list[str]) -> str:
    tokens = fields[: rng.choice([len(fields)] * 8 + [3, 7])] + rng.choice(
        [[], [], ["more"]]
    )
    indent = rng.choice(["", "  "])
    separator = rng.choice([" ", "   ", " \t"])
    return indent + separator.join(tokens) + rng.choice(["", "\r"])


def _files(rng: Random, folders: list[tuple[int, str]]) -> list[dict]:
    files = {}
    for campaign_id, folder in folders:
        totals = _join_lines(
            rng,
            [
                "<pre>",
                _join_fields(rng, [_random_numeric_token(rng) for _ in range(15)]),
            ],
        )
        contents = {
            "result.csv": _random_result_csv(rng),
            "results.csv": _random_result_csv(rng),
        }
        contents |= {
            "totals.html": totals,
            rng.choice(["Result.csv", "a.png", "b.PNG"]): None,
        }
        for name in rng.sample(list(contents), 3):
            text = rng.choice([contents[name]] * 15 + ["", None])
            files[campaign_id, folder, name] = make_report_file(
                folder, name, text, campaign_id
            )
    return list(files.values())


def _random_node_line(rng: Random) -> str:
    integers_only = rng.random() < 0.5
    fields = [
        str(rng.randrange(3)) if integers_only else _random_numeric_token(rng)
        for _ in range(30)
    ]
    fields[4] = rng.choice(["0", "0", "0.0", "100", "250", "400", "-", "5%"])
    for index in (0, 12, 13, 16):
        fields[index] = rng.choice([fields[index]] * 12 + [""]) + "%"
    return _join_fields(rng, fields)


def _random_latency_line(rng: Random) -> str:
    values = [
        "0ms",
        "0.00us",
        "500.00us",
        "1ms",
        "4000us",
        "<1us",
        "412",
        "1.20s",
        "3.10MS",
    ]
    values += ["1.2.5ms", "7s5ms", ".us", "2msus", *["4.5ms", "9.25ms"] * 6]
    policy = rng.choice(["-total-"] * 8 + ["subtotal-a", "TOTAL-", "gold"])
    return _join_fields(rng, [policy, *rng.choices(values, k=13)])


def _random_log_rows(
    rng: Random, folders: list[tuple[int, str]], file_names: list[str], make_line
) -> list[dict]:
    lines = {}
    for campaign_id, folder in folders:
        for name in _random_choices(rng, file_names):
            first_line_no = rng.choice([1, 1, 1010])
            for offset in rng.sample(range(40), rng.choice([1, 30, 40])):
                logged_at = _BEFORE_DST_GAP + timedelta(
                    seconds=offset + rng.choice([0, 0, 0, 1, 0.5])
                )
                lines[campaign_id, folder, name, first_line_no + offset] = {
                    "campaign_id": campaign_id,
                    "folder": folder,
                    "file_name": name,
                    "line_no": first_line_no + offset,
                    "logged_at": logged_at,
                    "received_at": logged_at
                    + timedelta(seconds=rng.choice([-0.5, 1.75, 4000])),
                    "line_text": rng.choice(
                        [make_line(rng)] * 20 + [None, "", "disk 98% full"]
                    ),
                }
    return _shuffle_with_duplicates(rng, list(lines.values()))


def _pattern_file(rng: Random, campaign_id: int) -> dict:
    choices = {
        "dedup_ratio": ["1"] * 6 + ["01", "2", "1.5"],
        "compression_ratio": ["1"] * 9 + [""],
        "scenario": _SCENARIOS[:-2] + ["rand_bs4k_read100"] * 4,
        "iops": ["0", "00", "100", "0100", "120", "12k", "1234567890"],
        "note": ["again"],
    }
    header = rng.sample(list(choices), rng.choice([5, 5, 5, 5, 4]))
    rows = [
        [rng.choice(choices[name]) for name in header]
        for _ in range(rng.choice([0, 25, 40]))
    ]
    return {
        "campaign_id": campaign_id,
        "saved_at": _random_timestamp(rng),
        "file_text": _format_csv(rng, header, rows),
    }


def _random_checkpoint(rng: Random, checkpoint_id: int) -> dict:
    return {
        "checkpoint_id": checkpoint_id,
        "campaign_id": rng.choice([1, 2, 3, 4, 5, 99]),
        "saved_at": _random_timestamp(rng),
        "test_mode": rng.choice(["auto", "inc", "file", "file"]),
        "dedup_ratio": 1,
        "compression_ratio": 1,
        "scenario": rng.choice(["rand-bs4k-read100"] * 3 + ["rand_bs4k_read100"]),
        "iops": rng.choice([0, 100]),
    }


def _random_comparison(rng: Random, comparison_id: int) -> list[dict]:
    return [
        {
            "comparison_id": comparison_id,
            "slot": slot,
            "campaign_id": rng.choice(_CAMPAIGN_IDS * 4 + [None, 1234]),
            "legend": rng.choice(["A", " b ", "", "新<型>"] * 8 + [None]),
            "color": rng.choice([None, None, "teal", "#3a7f5c", ""]),
        }
        for slot in rng.sample(range(-2, 13), rng.choice([1, 2, 2, 3, 7]))
    ]


def _random_message(rng: Random, message_id: int) -> dict:
    paths = [*"a/b.png b.c/d .png ..html x/.a.xlsx c.tar.html d.PNG e. f/".split(), ""]
    return {
        "message_id": message_id,
        "campaign_id": rng.choice(_CAMPAIGN_IDS),
        "sent_at": _random_timestamp(rng),
        "message_type": rng.choice(_MESSAGE_TYPES),
        "title": rng.choice([None, "Title"]),
        "message_body": rng.choice([None, "Body\r\n"]),
        "attachments": rng.choice(
            [None, _random_choices(rng, paths), _random_choices(rng, paths)]
        ),
    }


def _random_channel(rng: Random, campaign_id: int, service: str) -> dict:
    return {
        "campaign_id": campaign_id,
        "service": service,
        "address": rng.choice([None, "", " ", "room-1", "room-2"]),
        "message_types": _random_choices(rng, _MESSAGE_TYPES, 9),
    }
