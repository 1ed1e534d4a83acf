"""Open deliveries: where orders are stuck, and when they can be expected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import exact_mean
from starmart.operators.lookup import known_rows, sized
from starmart.plans import fact
from starmart.plans.warehouse import RawTables, Warehouse

MILESTONE_DATES = ("picked_date", "invoiced_date", "dispatched_date", "delivered_date")
#: Deliveries that a store must have made before its own delivery time counts instead of that of its size.
ENOUGH_DELIVERIES = 30


def order_milestones(raw: RawTables, wh: Warehouse) -> DataFrame:
    """The fact's rows (without order keys) with the dates of ERP integration and of the four milestones."""
    current = fact.current_order_snapshots(raw.order_extract).drop("snapshots")
    rows = fact.order_rows(
        current, raw.store_alias, wh.dim_loja, wh.dim_categoria,
        keep=[F.to_date("integrated_at_ts").alias("integrated_date"), *MILESTONE_DATES],
    )
    return rows


def _sizes(wh: Warehouse) -> DataFrame:
    return sized(wh.dim_loja.select("sk_loja", "porte"), known_rows(wh.dim_loja))


def open_order_backlog(raw: RawTables, wh: Warehouse) -> DataFrame:
    """Undelivered orders per store size and pending stage: count, value and days since the last milestone.

    Waiting is counted up to the day of the last extraction. The last milestone is the furthest that has a date,
    even if an earlier one is blank; an order that reached none waits since its ERP integration.
    """
    reached = [("dispatched_date", "entrega"), ("invoiced_date", "despacho"), ("picked_date", "nota")]
    stage, since = F.lit("separacao"), F.col("integrated_date")
    for date, pending in reversed(reached):
        stage = F.when(F.col(date).isNotNull(), F.lit(pending)).otherwise(stage)
        since = F.coalesce(F.col(date), since)
    today = raw.order_extract.agg(F.to_date(F.max("extracted_at"))).scalar()
    waiting = order_milestones(raw, wh).where("delivered_date IS NULL").select(
        "sk_loja", "vl_liquido", stage.alias("etapa_pendente"), F.datediff(today, since).alias("days")
    )
    per_store = waiting.groupBy("sk_loja", "etapa_pendente").agg(
        F.count("*").alias("orders"), F.sum("vl_liquido").alias("value"),
        F.sum("days").alias("days"), F.count("days").alias("dated"), F.max("days").alias("longest"),
    )
    return per_store.join(_sizes(wh), "sk_loja").groupBy("porte", "etapa_pendente").agg(
        F.sum("orders").alias("pedidos"), F.sum("value").cast("decimal(25,2)").alias("valor_parado"),
        exact_mean(F.sum("days"), F.sum("dated"), 1, 10).alias("media_dias_parado"), F.max("longest").alias("max_dias_parado"),
    )


def predict_delivery_dates(raw: RawTables, wh: Warehouse, since: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """A delivery date for every order invoiced on or after ``since``, from deliveries completed before.

    The forecast adds to the invoice date the median days from invoice to delivery of the order's store, or of all stores
    of its size where the store has made few deliveries, or of all orders. It is the invoice date itself
    if nothing was ever delivered. What happened from ``since`` on changes no forecast.
    """
    orders = order_milestones(raw, wh).select("numero_pedido", "sk_loja", "invoiced_date", "delivered_date").join(_sizes(wh), "sk_loja")
    days = F.datediff("delivered_date", "invoiced_date")
    # Counts of each number of days are few, however many deliveries there are.
    known = orders.where((F.col("delivered_date") < since) & (F.col("invoiced_date") < since)).groupBy(
        "sk_loja", "porte", days.alias("days")
    ).agg(F.count("*").alias("n")).where("days >= 0")

    def median(*keys: str) -> DataFrame:
        return known.groupBy(*keys).agg(F.percentile("days", 0.5, F.col("n")).alias("median"), F.sum("n").alias("deliveries"))

    of_store = median("sk_loja").where(F.col("deliveries") >= ENOUGH_DELIVERIES).select("sk_loja", F.col("median").alias("of_store"))
    of_size = median("porte").select("porte", F.col("median").alias("of_size"))
    of_all = median().select("median").scalar()
    forecast = F.round(F.coalesce("of_store", "of_size", of_all, F.lit(0.0))).cast("int")
    return (
        orders.where(F.col("invoiced_date") >= since)
        .join(sized(of_store, known_rows(wh.dim_loja)), "sk_loja", "left")
        .join(sized(of_size, known_rows(wh.dim_loja)), "porte", "left")
        .select(
            "numero_pedido", F.col("invoiced_date").alias("data_nota"), F.col("delivered_date").alias("entrega_real"),
            F.date_add("invoiced_date", forecast).alias("entrega_prevista"),
        )
    )
