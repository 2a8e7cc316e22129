"""Materialised tables leave no shuffle files behind."""

import os
import time

from bibmatch.sources.storage import FREE_SHUFFLES, materialize


def test_shuffle_files_go_once_the_table_is_written(spark, scratch):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        found = disk.getAllFiles()
        return {found.apply(i).getName() for i in range(found.size())}

    before, setting = files(), spark.conf.get(FREE_SHUFFLES, None)
    stored = materialize(spark.range(1000).repartition(3).groupBy("id").count(), os.path.join(scratch, "table"))
    end = time.time() + 20
    while any(f.startswith("shuffle_") for f in files() - before) and time.time() < end:
        time.sleep(0.2)
    assert not [f for f in files() - before if f.startswith("shuffle_")]
    assert stored.count() == 1000 and spark.conf.get(FREE_SHUFFLES, None) == setting
