"""What stored tables leave on the disks."""

import glob
import time

from triage.llm.tables import cut, release


def test_shuffled_data_of_dropped_tables_leaves_the_disk(spark):
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())

    def shuffled():
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before = shuffled()
    stored = cut(spark.range(1000).selectExpr("id % 700 as k").groupBy("k").count())
    new = shuffled() - before
    release(spark)
    for _ in range(50):  # the files go soon after, not at once
        if not new & shuffled():
            break
        time.sleep(0.1)
    assert new and not new & shuffled() and stored.count() == 700
