"""How order snapshots travel: shuffled before they are sorted, and numbered by order numbers alone."""

import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import audits, dimensions, fact
from starmart.plans.warehouse import read_raw


def below_first_maximum(df) -> str:
    """The plan between the scan and the first step that looks for the latest snapshots."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("partial_max(struct(extracted_at", 1)[1].split("FileScan")[0]


@pytest.mark.parametrize("job", ["audit_channel_label_present", "audit_negative_lags", "audit_order_date_range", "audit_row_counts", "join_date_roles"])
def test_snapshots_are_shuffled_before_they_are_sorted(spark, data_dir, job):
    assert "Exchange hashpartitioning(order_no" in below_first_maximum(getattr(jobs, job)(spark, os.path.join(data_dir, "sf0.001")))


def test_current_values_are_checked_after_the_shuffle(spark, data_dir):
    orders = read_raw(spark, os.path.join(data_dir, "sf0.001")).order_extract
    assert "Exchange hashpartitioning(order_no" in below_first_maximum(audits.flag_unparseable_values(fact.current_order_snapshots(orders)))


def test_only_order_numbers_are_moved_to_number_orders(spark, data_dir, monkeypatch):
    raw = read_raw(spark, os.path.join(data_dir, "sf0.001"))
    dims = dimensions.build_store_dim(raw.store_registry), dimensions.build_category_dim(raw.order_extract)
    moved, number = [], fact.add_dense_key
    monkeypatch.setattr(fact, "add_dense_key", lambda df, *a, **b: moved.append(df.columns) or number(df, *a, **b))
    # An order without a number, made up for the test, comes first.
    orders = raw.order_extract.unionByName(raw.order_extract.limit(1).withColumn("order_no", F.lit(None).cast("string")))
    rows = fact.build_order_fact(orders, raw.store_alias, *dims).select("numero_pedido", "sk_pedido").collect()
    assert moved == [["order_no"]]
    assert [r.sk_pedido for r in sorted(rows, key=lambda r: r.numero_pedido or "")] == list(range(1, len(rows) + 1))
