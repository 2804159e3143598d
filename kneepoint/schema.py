"""Data model definitions: keys, metric columns, file names and table schemas.

A *campaign* tests one storage system. A *run* is one test at one requested load, its *target*.
Runs of one campaign under one *condition* (data reduction ratios and scenario) form a *curve*,
and a *sweep* is one pass over a curve. All latencies are in milliseconds.
"""

RATIO_KEYS = ["dedup_ratio", "compression_ratio"]
CONDITION_KEYS = [*RATIO_KEYS, "scenario"]
CURVE_KEYS = ["campaign_id", *CONDITION_KEYS]
POINT_KEYS = [*CURVE_KEYS, "target_iops"]
SWEEP_KEYS = ["campaign_id", "sweep_id"]
SWEEP_TARGET_KEYS = [*SWEEP_KEYS, "target_iops"]
FOLDER_KEYS = ["campaign_id", "folder"]
FILE_KEYS = [*FOLDER_KEYS, "file_name"]

# Sort keys that order runs chronologically, in the ledger and in a report tree.
LEDGER_ORDER = ["started_at", "run_id"]
TREE_ORDER = ["stamp", "folder"]

# Load generator metrics, in the order they appear in its totals line and in result files.
METRICS = """
    iops throughput blocksize read_pct resp_time read_resp write_resp read_max write_max
    resp_stddev queue_depth cpu_sys_u cpu_sys
""".split()
METRIC_HEADERS = {name: name for name in METRICS} | {"cpu_sys_u": "cpu_sys+u"}

# Columns expected in every result file; all others are extras.
CORE_HEADERS = ["target_iops", "timestamp", *METRIC_HEADERS.values()]

# Fields of a latency log line after the policy name: total latency, then its components.
LATENCIES = """
    storage_latency network_latency cluster_latency data_latency disk_latency qos_max qos_min
    nvram_latency cloud_latency flexcache_latency sm_sync_latency va_latency av_scan_latency
""".split()
LATENCY_COMPONENTS = LATENCIES[1:]

# Fields of a node log line, in order. Three are strings and four have a percent sign.
NODE_FIELDS = """
    cpu nfs cifs http storage_iops net_in net_out disk_read disk_write tape_read tape_write
    cache_age cache_hit cp_time cp_type cp_ph disk_util other_ops fcp iscsi fcp_in fcp_out
    iscsi_in iscsi_out nvmef nvmef_in nvmef_out nvmet nvmet_in nvmet_out
""".split()
COUNTERS = [
    name for name in NODE_FIELDS if name not in ("cache_age", "cp_type", "cp_ph")
]
PERCENT_COUNTERS = ["cpu", "cache_hit", "cp_time", "disk_util"]
LEDGER_COUNTERS = ["cpu", "storage_iops", "cache_hit", "disk_util"]

# Nested ledger columns that store a run's latency breakdown and node counters.
STORAGE_SIDE_COLUMNS = ["breakdown", "nodes"]

# File names in a report tree.
TOTALS_FILE = "totals.html"
LATENCY_LOG = "qos_statistics_latency_show.log"
RUN_FILE = "result.csv"
CURVE_FILE = "results.csv"
CHART_PAGE = "results.html"
CHART_IMAGE = "results.png"
WORKBOOK = "results.xlsx"
SUMMARY_FILE = "result_scenario.csv"
RATIO_FILE = "result_dedupcomp.csv"
INDEX_PAGE = "graphlist.html"
CAMPAIGN_FILE = "results_all.csv"
SHEET_FILE = "sheet.csv"
PATTERN_FILE = "retest.csv"
SETTINGS_FILE = "settings.json"


def _double_columns_ddl(names: list[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


_LOG_LINES_SCHEMA = """
    campaign_id bigint, folder string, file_name string, line_no int,
    logged_at timestamp_ntz, received_at timestamp_ntz, line_text string
"""

TABLE_SCHEMAS = {
    "storage_models": """
        model_id bigint, model_name string, media string, protocol string,
        node_count int, cores_per_node int, drive_count int
    """,
    "campaigns": """
        campaign_id bigint, model_id bigint, created_at timestamp_ntz, graph_title string,
        test_mode string, merge_mode string, storage_type string, server_count int,
        server_threads int, test_duration int, test_warmup int, cooldown_wait int, max_retry int,
        inc_iops_start int, inc_iops_step int, dedup_ratios array<int>,
        compression_ratios array<int>, read_ratios array<int>, random_block_sizes array<int>,
        sequential_block_sizes array<int>, scenario_list array<string>,
        cutoff_latency array<double>, upload_url string, upload_prefix string
    """,
    "run_results": f"""
        run_id bigint, campaign_id bigint, dedup_ratio int, compression_ratio int, scenario string,
        sweep_id bigint, test_mode string, target_iops string, started_at timestamp_ntz,
        loaded_at timestamp_ntz, {_double_columns_ddl(METRICS)}, breakdown struct<{_double_columns_ddl(LATENCIES)}>,
        nodes array<struct<node string, {_double_columns_ddl(LEDGER_COUNTERS)}>>
    """,
    "report_files": """
        campaign_id bigint, folder string, file_name string, received_at timestamp_ntz,
        size_bytes bigint, file_text string
    """,
    "node_log_lines": _LOG_LINES_SCHEMA,
    "latency_log_lines": _LOG_LINES_SCHEMA,
    "pattern_files": "campaign_id bigint, saved_at timestamp_ntz, file_text string",
    "checkpoints": """
        checkpoint_id bigint, campaign_id bigint, saved_at timestamp_ntz, test_mode string,
        dedup_ratio int, compression_ratio int, scenario string, iops bigint
    """,
    "comparison_entries": """
        comparison_id bigint, slot int, campaign_id bigint, legend string, color string
    """,
    "messages": """
        message_id bigint, campaign_id bigint, sent_at timestamp_ntz, message_type string,
        title string, message_body string, attachments array<string>
    """,
    "channels": "campaign_id bigint, service string, address string, message_types array<string>",
}
