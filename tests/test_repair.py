"""Repair of fact partitions whose values disagree with the visit date."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from starloom.plans.storage import repair_fact_partitions
from starloom.sources.schemas import FACT_SCHEMA, PARTITION_COLUMNS


def test_a_null_partition_is_emptied_and_others_keep_their_files(spark, tmp_path):
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)]
    parts = [(2025, 1, 1), (None, None, None), (2025, 1, 3)]
    rows = [
        (f"U{i}", i, 1, 1, 1, 5.0, day, None, None, *part)
        for i, (day, part) in enumerate(zip(days, parts))
    ]
    rows.append(("U9", 9, 1, 1, 1, 5.0, days[0], None, None, 2025, None, 1))
    path = str(tmp_path / "fct_user_place_interaction.parquet")
    spark.createDataFrame(rows, FACT_SCHEMA).write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    kept_folder = f"{path}/year=2025/month=1/day=3"
    kept = sorted(os.listdir(kept_folder))

    for _ in range(2):
        repaired = repair_fact_partitions(spark, str(tmp_path))
        got = {(r.userId, r.year, r.month, r.day) for r in repaired.collect()}
        assert got == {("U0", 2025, 1, 1), ("U1", 2025, 1, 2), ("U2", 2025, 1, 3), ("U9", 2025, 1, 1)}
        assert repaired.count() == 4
        assert sorted(os.listdir(kept_folder)) == kept
    assert repaired.where(F.col("year").isNull() | F.col("month").isNull()).isEmpty()
