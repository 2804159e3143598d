import io
import re
import time
import zipfile
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr
from kneepoint.session import get_shared_dir
from kneepoint.sinks import CAMPAIGN_RANGE, Output, Table
from kneepoint.sinks.archives import build_zip_chunks
from kneepoint.sinks.files import write_files
from kneepoint.tasks import rows_of
from tests.support.plans import count_scanned_files
from tests.support.rows import read_tree
from tests.support.stored import published


@pytest.fixture
def frame(spark):
    def make_df(**values: int):
        pairs = ", ".join(f"('{key}', {value})" for key, value in values.items())
        return spark.sql(f"VALUES {pairs} AS rows(key, value)")

    return make_df


def content(table: Table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_upsert_overwrites_by_key_and_persists(spark, frame, out):
    table = Table(spark, out, key=["key"])
    table.upsert(frame(a=1, b=1)).upsert(frame(b=2, c=2)).upsert(frame(c=3))
    assert content(Table(spark, out)) == [("a", 1), ("b", 2), ("c", 3)]


def test_upsert_writes_only_changed_rows_and_lookup_prunes_partitions(spark, out):
    campaigns_df = spark.range(800).selectExpr("id AS campaign_id", "-1 AS value")
    table = Table(spark, out, ["campaign_id"], [CAMPAIGN_RANGE]).replace(campaigns_df)
    update_df = spark.sql("SELECT 123L AS campaign_id, 1 AS value")
    merged_df = table.upsert(update_df).read()
    assert (merged_df.count(), merged_df.filter("value > 0").collect()) == (
        800,
        [(123, 1)],
    )
    assert spark.read.parquet(table.paths()[-1]).count() == 1

    matched_df = table.read_matching(update_df.select("campaign_id"))
    plan = matched_df._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*campaign_range#\d+L? = 1", plan)
    assert (
        count_scanned_files(matched_df, below=out)
        == count_scanned_files(merged_df, below=out) - 7
    )
    assert matched_df.collect() == [(123, 1)]


def test_removed_key_without_new_rows_is_deleted_and_can_be_reinserted(
    spark, frame, out
):
    table = Table(spark, out, ["key"]).replace(
        frame(a=1, b=1, c=2).union(frame(b=2, c=3))
    )
    table.upsert(frame(b=5), removed=frame(a=0, b=0, z=0))
    assert content(table) == [("b", 5), ("c", 2), ("c", 3)]
    assert content(table.replace(frame(a=7), within="key < 'c'")) == [
        ("a", 7),
        ("c", 2),
        ("c", 3),
    ]


def test_commit_markers_do_not_grow_and_compaction_writes_plain_parquet(
    spark, frame, out
):
    table = Output(spark, out).table("values", ["key"])
    for value in range(5):
        table.upsert(frame(a=value, b=1), tag=f"step {value}", removed=frame(b=0))
    markers = [text for name, text in read_tree(out).items() if name.endswith(".json")]
    assert (len(markers), len(set(markers))) == (5, 1)
    Output(spark, out).compact()
    table = Output(spark, out).table("values").upsert(frame(a=0), tag="step 0")
    assert sorted(spark.read.parquet(*table.paths()).collect()) == [("a", 4), ("b", 1)]


def test_upsert_rejects_schema_mismatch(spark, frame, out):
    table = Table(spark, out, ["key"]).replace(frame(a=1))
    with pytest.raises(ValueError, match="value"):
        table.upsert(frame(b=2).drop("value"))
    assert table.version == 1


def test_tagged_write_is_idempotent(spark, frame, out):
    Table(spark, out).append(frame(a=1), tag="batch 0")
    table = (
        Table(spark, out)
        .append(frame(a=1), tag="batch 0")
        .append(frame(a=2), tag="batch 1")
    )
    assert content(table) == [("a", 1), ("a", 2)]


def test_failed_write_leaves_table_unchanged(spark, frame, out):
    table = Table(spark, out, key=["key"]).replace(frame(a=1))
    snapshot_df = table.read()
    failing_df = spark.range(100).selectExpr(
        "string(id) AS key", "int(1 / (id - 99)) AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert content(Table(spark, out)) == [("a", 1)]
    assert content(Table(spark, out).replace(frame(b=2))) == [("b", 2)]
    assert snapshot_df.first().key == "a"


def test_partition_values_and_empty_commits_round_trip(spark, frame, out):
    df = frame(**{"007": 1, "": 2, "a/b": 3})
    table = Table(spark, out, partition_by=["key"]).append(df.filter("value > 9"))
    assert content(table) == []
    assert content(table.append(df)) == [("", 2), ("007", 1), ("a/b", 3)]


def test_read_raises_for_table_without_commits(spark, out):
    with pytest.raises(FileNotFoundError):
        Table(spark, out).read()


def test_write_files_orders_chunks_and_prevents_path_traversal(spark, tmp_path):
    chunks_df = spark.range(100).selectExpr(
        "array('a b/100%.txt.gz', '../../escape', '/配線図')[id % 3] AS path",
        "-id AS position",
        "concat(id, ',') AS content",
    )
    manifest = write_files(chunks_df, str(tmp_path / "the root")).collect()
    files = read_tree(tmp_path / "the root")
    assert {row.path: row.size_bytes for row in manifest} == {
        p: len(c) for p, c in files.items()
    }
    assert set(files) == {"a b/100%.txt.gz", "%2E%2E/%2E%2E/escape", "配線図"}
    assert files["a b/100%.txt.gz"].decode() == "".join(
        f"{n}," for n in range(99, -1, -3)
    )


def test_task_retry_after_mid_file_failure_leaves_no_partial_output(
    spark, tmp_path, monkeypatch
):
    def fail_on_first_attempt(batches):
        for index, row in enumerate(rows_of(batches)):
            if index == 75 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made to fail by the test")
            yield row

    monkeypatch.setattr("kneepoint.sinks.files.rows_of", fail_on_first_attempt)
    chunks_df = spark.range(1000).selectExpr(
        "string(id % 20) path", "id position", "'x' content"
    )
    assert write_files(chunks_df, str(tmp_path)).count() == 20
    assert read_tree(tmp_path) == {str(index): b"x" * 50 for index in range(20)}


def test_archive_supports_small_and_large_members(spark, tmp_path):
    chunks_df = spark.range(3000).selectExpr(
        "'all.zip' AS path",
        "if(id = 0, 'short', 'logs/long') AS member",
        "id AS position",
        "lpad(string(id), 1000, '.') AS content",
    )
    write_files(chunks_df, str(tmp_path)).collect()
    archive = zipfile.ZipFile(io.BytesIO(read_tree(tmp_path)["all.zip"]))
    assert archive.read("short").decode() == "0".rjust(1000, ".")
    assert archive.read("logs/long").decode() == "".join(
        f"{n:.>1000}" for n in range(1, 3000)
    )


def test_zip_chunks_are_compressed_before_final_concatenation(spark, tmp_path):
    chunks_df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot.zip', concat(id % 7, '.zip')) AS path",
        "if(id % 2 = 0, 'logs/長い', concat('../', id)) AS member",
        "-id AS position",
        "repeat(string(id), id % 500) AS content",
    )
    expected = {}
    for path, member, _, text in chunks_df.orderBy("position").collect():
        members, name = expected.setdefault(path, {}), member.replace("..", "%2E%2E")
        members[name] = members.get(name, b"") + text.encode()
    zip_df = build_zip_chunks(
        chunks_df.union(spark.sql("VALUES ('empty.zip', 'nothing', 0, '')"))
    )
    sizes = dict(zip_df.groupBy("path").agg(expr("sum(length(content))")).collect())
    write_files(zip_df, str(tmp_path)).collect()

    for path, zip_bytes in read_tree(tmp_path).items():
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        actual = {name: archive.read(name) for name in archive.namelist()}
        assert actual == expected.pop(path, {"nothing": b""})
        assert len(zip_bytes) == sizes[path]
    assert not expected


def test_publish_does_not_carry_over_previous_files(spark, out):
    for name in ("old.txt", "new.txt"):
        chunks_df = spark.sql(
            f"SELECT '{name}' AS path, 1 AS position, 'text' AS content"
        )
        Output(spark, out).publish("tree", chunks_df)
    assert published(spark, out, "tree") == {"new.txt": b"text"}


def test_default_output_path_is_unique_and_under_shared_dir(spark):
    first_path = Output(spark).path
    second_path = Output(spark).path
    assert first_path != second_path
    assert first_path.startswith(get_shared_dir(spark))


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_write_cleans_up_shuffle_files(spark, out):
    files_before = list_shuffle_files(spark)
    df = spark.range(1000).repartition(4, "id")
    assert Table(spark, out).replace(df).exists()
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before


def test_publish_writes_dataframes_sequentially_and_skips_failed_version(spark, out):
    def make_file_df(name: str, content_expr: str):
        return spark.range(1).selectExpr(
            f"'{name}' AS path", "id AS position", content_expr
        )

    failing_df = make_file_df(
        "second.txt", "string(raise_error(string(id))) AS content"
    )
    with pytest.raises(PySparkException):
        Output(spark, out).publish(
            "tree", [make_file_df("first.txt", "'1' AS content"), failing_df]
        )
    assert read_tree(f"{out}/tree/edition-1") == {"first.txt": b"1"}
    Output(spark, out).publish("tree", make_file_df("new.txt", "'2' AS content"))
    assert published(spark, out, "tree") == {"new.txt": b"2"}
