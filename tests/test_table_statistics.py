import datetime as dt

import pytest

from newsrank.operators.stats import column_statistics
from newsrank.sources.store import StageStore

SCHEMA = "id long, name string, `a.b` double, day date, tags array<string>, none string"
ROWS = [(i, f"é{i % 700}", i / 7 if i % 3 else None, dt.date(2022, 1, 1) + dt.timedelta(days=i % 40), ["x", str(i % 9)], None) for i in range(5000)]


def by_column(df):
    return {r.column_name: tuple(r)[1:] for r in df.collect()}


def test_counts_extremes_and_estimates(spark):
    got = by_column(column_statistics(spark.createDataFrame(ROWS, SCHEMA).repartition(4)))
    assert got["id"][:4] == (5000, 0, "0", "4999") and got["id"][4] == pytest.approx(5000, rel=0.05)
    assert got["name"][:4] == (5000, 0, "é0", "é99") and got["name"][4] == pytest.approx(700, rel=0.05)
    assert got["a.b"][:2] == (5000, 1667) and float(got["a.b"][3]) == 4999 / 7
    assert got["day"] == (5000, 0, "2022-01-01", "2022-02-09", 40)
    assert got["tags"] == (5000, 0, None, None, 9) and got["none"] == (5000, 5000, None, None, 0)
    assert by_column(column_statistics(spark.createDataFrame([], SCHEMA)))["id"] == (0, 0, None, None, 0)


def test_an_append_adds_its_own_statistics(spark, scratch):
    store = StageStore(spark, scratch)
    store.write(spark.createDataFrame(ROWS[:3000], SCHEMA), "t", with_stats=True)
    store.append(spark.createDataFrame(ROWS[2000:], SCHEMA), "t")
    appended, whole = by_column(store.statistics("t")), by_column(column_statistics(store.read("t")))
    assert {c: v[:4] for c, v in appended.items()} == {c: v[:4] for c, v in whole.items()} and appended["id"][0] == 6000
    # Merged sketches are read by another estimator than whole ones, so both are held to the true number.
    assert appended["id"][4] == pytest.approx(5000, rel=0.05) and appended["name"][4] == pytest.approx(700, rel=0.05)
