"""The running profile: exact counts, close estimates, and no second look at earlier days."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.plans.running_profile import RUNNING_PROFILE_SQL, running_profile

from .conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_running_profile_matches_result_sql(spark, ducks, folder):
    found = {(r["day"], r["column_name"]): r for r in running_profile(spark, data_dir(folder)).collect()}
    want = ducks(folder).execute(RUNNING_PROFILE_SQL).fetchall()
    assert len(found) == len(want)
    for day, column, rows, nulls, total, all_nulls, distinct in want:
        r = found[day, column]
        assert (r["day_rows"], r["total_rows"]) == (rows, total)
        assert r["day_null_fraction"] == pytest.approx(nulls) and r["null_fraction"] == pytest.approx(all_nulls)
        assert abs(r["approx_distinct"] - distinct) <= (1 if distinct < 100 else 0.05 * distinct)


def test_later_days_extend_the_stored_profile(spark):
    source, store = (tempfile.mkdtemp(prefix="sluice-profile-") for _ in range(2))
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/vitals_stream.parquet").cache()
    early = rows.where(F.col("last_updated_at") < "2024-07-01")
    early.write.parquet(f"{source}/first/vitals_stream.parquet")
    # of the earlier days only one row is left, so reading them again would show
    early.limit(1).union(rows.where(F.col("last_updated_at") >= "2024-07-01")).write.parquet(f"{source}/second/vitals_stream.parquet")
    before = running_profile(spark, f"{source}/first", store).count()
    after = running_profile(spark, f"{source}/second", store)
    assert after.count() > before
    assert {r[0] for r in after.groupBy("column_name").agg(F.max("total_rows")).select("max(total_rows)").collect()} == {rows.count()}
    assert running_profile(spark, f"{source}/second", store).count() == after.count()
