"""The order fact: one row per order from its current snapshot.

Plan shape: the extract is reduced to the latest snapshot per order number
(one aggregation, combined map-side), every cleansing rule is one projection,
and the store and category keys are lookups against their dimensions
(broadcast only when their size has been checked).  The order surrogate key is
optional, because no report reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import date_key
from starmart.operators.keys import add_dense_key
from starmart.operators.snapshots import latest_per_key
from starmart.plans import cleansing, schemas


def current_order_snapshots(orders: DataFrame) -> DataFrame:
    """One current row per order number (latest extraction wins) and its snapshot count."""
    return latest_per_key(orders, "order_no", "extracted_at", count_col="snapshots")


def order_rows(
    current: DataFrame, store_alias: DataFrame, dim_loja: DataFrame, dim_categoria: DataFrame, keep: Sequence[str | F.Column] = ()
) -> DataFrame:
    """Fact columns (without ``sk_pedido``) from current snapshot rows, and whatever of theirs ``keep`` selects."""
    parsed = cleansing.with_lags(current)
    with_store = cleansing.resolve_store_key(parsed, store_alias, dim_loja)
    with_category = cleansing.resolve_category_key(with_store, dim_categoria)
    return with_category.select(
        F.col("order_no").alias("numero_pedido"),
        date_key(F.to_date("ordered_at_ts")).alias("sk_tempo_pedido"),
        date_key("delivered_date").alias("sk_tempo_entrega"),
        "sk_loja",
        "sk_categoria",
        cleansing.discount_label().alias("houve_desconto"),
        cleansing.channel_label().alias("canal_pedido"),
        F.col("ordered_at_ts").alias("dt_pedido"),
        cleansing.item_count().alias("qt_itens"),
        cleansing.net_value().alias("vl_liquido"),
        *[F.col(c) for c in schemas.LAG_COLUMNS],
        *keep,
    )


def build_order_fact(
    orders: DataFrame,
    store_alias: DataFrame,
    dim_loja: DataFrame,
    dim_categoria: DataFrame,
    with_order_key: bool = True,
) -> DataFrame:
    """The fact from raw order rows; ``sk_pedido`` numbers orders by order number.

    The numbering moves order numbers only; the rows meet their keys where the current snapshots are formed.
    """
    current = current_order_snapshots(orders).drop("snapshots")
    if not with_order_key:
        return order_rows(current, store_alias, dim_loja, dim_categoria)
    keys = add_dense_key(orders.select("order_no").distinct(), "order_no", "sk_pedido", dtype="bigint")
    # A missing order number sorts first and finds no partner in the join.
    keyed = current.join(keys, "order_no", "left").withColumn("sk_pedido", F.coalesce("sk_pedido", F.lit(1).cast("bigint")))
    rows = order_rows(keyed, store_alias, dim_loja, dim_categoria, keep=["sk_pedido"])
    return rows.select(*[F.col(f.name) for f in schemas.FATO_PEDIDO.fields])
