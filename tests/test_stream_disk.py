"""Test that streaming disk usage scales with row count, not with the number of state partitions."""

from pathlib import Path

from kneepoint.streaming import results
from tests.support.rows import run


def test_batch_writes_one_file_per_points_partition(spark, tables, out):
    runs = [
        run(iops, iops, campaign_id=n) for n in (1, 101, 201) for iops in range(1, 40)
    ]
    assert results.stream_latest_points(
        spark, tables(run_results=runs), out
    ).count() == len(runs)
    partition_dirs = Path(out).glob("points/commit=1/campaign_range=*")
    assert [len(list(path.glob("*.parquet"))) for path in partition_dirs] == [1, 1, 1]


def test_small_state_stores_do_not_preallocate_disk_space(spark, tables, out):
    def list_manifests() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
        )
        stores = (
            store
            for d in local_dirs
            for store in Path(d).parent.glob("spark-*/StateStore*")
        )
        return {
            path for store in stores for path in store.glob("workingDir-*/MANIFEST-*")
        }

    manifests_before = list_manifests()
    results.stream_latest_points(spark, tables(run_results=[run(1, 1)]), out)
    new_manifests = list_manifests() - manifests_before
    assert new_manifests
    assert max(path.stat().st_blocks * 512 for path in new_manifests) < 1 << 20
