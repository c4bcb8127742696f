"""What queries leave on the disks when they have ended."""

from __future__ import annotations

import glob
import time

from tradescope.llm.columns import parked, stored


def _shuffle_files(spark) -> set[str]:
    return set(glob.glob(f"{spark.conf.get('spark.local.dir')}/**/shuffle_*.data", recursive=True))


def test_stored_and_parked_tables_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    kept = [keep(spark.range(1000).groupBy("id").count(), *purpose) for keep, purpose in ((stored, ["numbers"]), (parked, []))]
    end = time.time() + 10
    while _shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert [table.count() for table in kept] == [1000, 1000]
