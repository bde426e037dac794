"""The latest row of every key."""

from pyspark.sql import functions as F

from stratus.operators.dedupe import greatest_first, latest_per_key, newest_first
from stratus.store import write_parquet


def test_one_part_of_the_input_is_sorted_by_several_tasks(spark, scratch_dir):
    rows = write_parquet(spark.range(0, 1000, 1, 1).select(
        F.when(F.col("id") % 50 != 0, F.col("id") % 50).alias("key"), (F.col("id") % 7).alias("at"), F.col("id").alias("file")), f"{scratch_dir}/rows")
    spark.sparkContext.setJobGroup("latest", "latest_per_key")
    got = latest_per_key(rows, ["key"], [newest_first("at")], [greatest_first("file")]).collect()
    spark.sparkContext.setJobGroup("other", "")
    best = {}
    for key, at, file in ((i % 50 or None, i % 7, i) for i in range(1000)):
        best.setdefault(key, []).append((at, file))
    expected = {key: (*max(found), sum(at == max(found)[0] for at, _ in found)) for key, found in best.items()}
    assert {r.key: (r["at"], r.file, r.tie_count) for r in got} == expected and len(got) == 50
    tracker = spark.sparkContext.statusTracker()
    first = min(stage for job in tracker.getJobIdsForGroup("latest") for stage in tracker.getJobInfo(job).stageIds)
    assert tracker.getStageInfo(first).numTasks > 1
