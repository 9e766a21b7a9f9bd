"""Physical plans keep the properties the jobs are designed for at scale."""

from __future__ import annotations

import re

import pytest

from eventide.plans import keyed, text, windows
from tests.support import plan_text


def test_keyed_running_jobs_never_gather_fact_rows_in_one_partition(spark, sf001):
    for job in (keyed.running_totals, windows.key_count_windows, windows.event_time_sessions):
        plan = plan_text(job(spark, sf001))
        assert "SinglePartition" not in plan
        assert "_bucket" in plan


def test_late_records_gather_only_the_bucket_summary(spark, sf001):
    plan = plan_text(windows.late_records(spark, sf001))
    singles = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert len(singles) <= 1
