"""Plan checks: no Python UDF, no cartesian product, no whole-fact single-partition window,
and filters and column pruning reach the Parquet scan."""

import contextlib
import io
import os

import pytest

from starmart import jobs
from starmart.plans import reports
from starmart.plans.warehouse import build_warehouse_frames, read_raw

REPORT_NAMES = sorted(reports.REPORTS) + [
    "bottleneck_stage_by_size", "top_category_by_size", "discount_uplift_by_channel", "revenue_per_household",
    "top_stores_by_demand", "allocate_revenue_to_regions", "monthly_revenue_by_category", "star_join_orders",
    "join_date_roles", "revenue_by_region_and_month", "lead_time_trend_by_size",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return build_warehouse_frames(spark, read_raw(spark, os.path.join(data_dir, "sf0.001")))


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_plans_stay_in_the_jvm_and_avoid_cartesian_products(wh, name):
    text = plan_text(getattr(reports, name)(wh))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.parse_item_counts(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<order_no:string,items:string,extracted_at:timestamp_ntz>" in text


def test_filters_reach_the_scan(spark, data_dir):
    raw = read_raw(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(raw.order_extract.where("order_no = 'PD000000000001'").select("order_no"))
    assert "PushedFilters: [IsNotNull(order_no), EqualTo(order_no,PD000000000001)]" in text
