"""Physical plans: broadcast of the lookup, pruned scans, pushed filters, no Python or cartesian operators."""

from __future__ import annotations

import contextlib
import io

import pytest

from clinilake.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
PURE_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_flagship_plan(spark, sf001):
    text = plan_text(jobs.gold_region_revenue(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<visit_id:string,billed_amount:double,paid_amount:double,discount_amount:double>" in text
    assert not any(op in text for op in FORBIDDEN)


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(jobs.stuck_pending_claims(spark, sf001))
    assert "EqualTo(claim_status,Pending)" in text.split("PushedFilters:")[1].split("\n")[0]


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    df = jobs.top_providers_per_region(spark, sf001)
    df.collect()
    text = plan_text(df)
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_or_cartesian_operators(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001), "simple")
    assert not any(op in text for op in FORBIDDEN), name
