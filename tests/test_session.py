"""Session helpers."""

import time

from jobsift import session


def _shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


def test_kept_frames_leave_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(session.SHUFFLE_CLEANUP)
    kept = session.materialize(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count())
    for _ in range(50):
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(session.SHUFFLE_CLEANUP) == setting
    assert kept.count() == 7
