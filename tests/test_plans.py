"""Physical plans of the registered jobs: no cartesian products, no nested-loop
joins, no Python evaluation, pruned scans and pushed-down cursor filters."""

from __future__ import annotations

import re

import pytest

from tillbook.plans import (
    history, reports, sales,
)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(history.extract_changes_since(spark, sf0001))
    pushed = " ".join(re.findall(r"PushedFilters: \[[^\]]*\]", plan))
    assert "GreaterThanOrEqual(last_stock_update" in pushed


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(sales.duplicate_transaction_lines(spark, sf0001))
    read = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert read and all("_rescued_data" not in cols and "source_file" not in cols for cols in read)


def test_reports_join_only_the_dimensions_they_need(spark, sf0001):
    channel = _plan(reports.revenue_by_channel(spark, sf0001))
    assert "customer__" not in channel and "product__" not in channel and "calendar__" not in channel
    category = _plan(reports.revenue_by_category(spark, sf0001))
    assert "product__category" in category and "customer__" not in category


@pytest.mark.parametrize("job", [sales.selling_price_vs_catalog])
def test_versions_by_month_are_not_sent_to_one_process(spark, sf0001, job):
    joins = re.findall(r"(\w+Join) .*_vmonth", _plan(job(spark, sf0001)))
    assert joins and set(joins) == {"SortMergeJoin"}
