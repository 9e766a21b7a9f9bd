"""Every job with a fully determined result against its reference SQL (DuckDB)."""

from __future__ import annotations

import pytest

from eventide.plans import  ingest, text, windows
from tests.support import diff, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


PARSED = {
    "activity_lines": ingest.activity_records,
    "geo_activity_lines": ingest.geo_activity_records,
    "timed_lines": ingest.timed_records,
    "pair_lines": ingest.key_value_records,
    "number_lines": ingest.number_records,
}


@pytest.mark.parametrize("table", sorted(PARSED))
def test_valid_and_rejected_lines_add_up(spark, tables, table, tmp_path):
    path, con = tables
    valid = PARSED[table](spark, path, f"{tmp_path}/rejected")
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    key = ["partition", "offset"] if "partition" in valid.columns else ["seq"]
    assert valid.select(key).intersect(rejected.select(key)).count() == 0 < rejected.count()
    text = "value" if "value" in rejected.columns and "line" not in rejected.columns else "line"
    columns = ", ".join(f'"{c}"' for c in key)
    lines = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table} WHERE {text} IS NOT NULL)").fetchone()[0]
    assert valid.count() + rejected.count() == lines


def test_late_side_output_holds_exactly_the_late_records(spark, sf001):
    late = windows.late_side_output(spark, sf001)
    audit = windows.late_records(spark, sf001)
    assert late.count() == audit.where("late").count() > 0
    assert late.columns == ["partition", "offset", "arrival_ts", "ts", "key", "value", "window_start"]
