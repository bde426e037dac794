"""Published versions: the newest publish is current, earlier ones stay."""

from stratus import store


def test_publish_versions(spark, scratch_dir):
    assert store.current_path(spark, scratch_dir, "t") is None
    a, _ = store.stage_version(spark.createDataFrame([(1,)], "x long"), scratch_dir, "t")
    store.publish(spark, scratch_dir, "t", a)
    b, _ = store.stage_version(spark.createDataFrame([(2,), (3,)], "x long"), scratch_dir, "t")
    # A staged candidate is not visible until it is published.
    assert store.read_current(spark, scratch_dir, "t").count() == 1
    store.publish(spark, scratch_dir, "t", b)
    assert store.current_path(spark, scratch_dir, "t") == b
    assert store.read_current(spark, scratch_dir, "t").count() == 2
    assert spark.read.parquet(a).count() == 1
