import pytest

from kneepoint.cli import parse_job_settings, main
from kneepoint.plans import reports, sweeps
from kneepoint.settings import SamplingRules
from tests.support.rows import SCENARIO_FOLDER, write_tree


def test_parses_settings_as_json_with_string_fallback():
    assignments = ["thresholds=[1, 2.5]", "scope=dedup1_comp1"]
    settings = parse_job_settings(reports.create_report, assignments, "o")
    assert settings == {
        "thresholds": [1, 2.5],
        "scope": "dedup1_comp1",
        "output_dir": "o",
    }


def test_nested_setting_overrides_are_applied_together():
    settings = parse_job_settings(
        sweeps.auto_mode_replay, ["rules.min_tests=25", "rules.max_tests=30"]
    )
    assert settings == {"rules": SamplingRules(min_tests=25, max_tests=30)}


@pytest.mark.parametrize(
    "arguments",
    [
        ["--set", "colour=red"],
        ["--set", "rules.typo=1"],
        ["--set", "loose"],
        ["--legend", "a"],
    ],
)
def test_rejects_invalid_arguments_before_running_job(arguments, capsys):
    with pytest.raises(SystemExit):
        main(["auto_mode_replay", "--tables", "nowhere", *arguments])
    assert "error" in capsys.readouterr().err


def test_cli_compares_published_report_trees(spark, tmp_path):
    csv_prefix = "target_iops,timestamp,iops,resp_time\n1,20250301-100000,0,0\n"
    roots = [
        write_tree(
            tmp_path / name, {f"{SCENARIO_FOLDER}/results.csv": csv_prefix + line}
        )
        for name, line in {
            "a": "2,20250301-110000,100,2",
            "b": "2,20250301-110000,300,2",
        }.items()
    ]
    output_path = str(tmp_path / "saved")
    arguments = ["--tree", *roots, "--legend", "old", "new", "--set", "thresholds=[1]"]
    main(["create_comparison_report", *arguments, "--save", output_path])
    ratios = dict(
        spark.read.parquet(output_path).select("legend", "ratio_to_baseline").collect()
    )
    assert ratios == {"old": 1, "new": 3}
