"""What was true at the time: stores' attributes by period, and books as they stood when a month closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import parse_money, parse_month_first_timestamp
from starmart.operators.keys import add_dense_key, add_unknown_member
from starmart.operators.lookup import known_rows, sized
from starmart.operators.metrics import share
from starmart.operators.snapshots import version_of
from starmart.plans import rules
from starmart.plans.dimensions import STORE_UNKNOWN, store_attributes
from starmart.plans.warehouse import Warehouse

STORE_ATTRIBUTES = (
    "nome_loja", "cidade", "uf", "mesorregiao", "populacao_cidade", "area_venda_m2", "porte", "faixa_franquia", "formato_loja",
)


def build_store_history(registry: DataFrame) -> DataFrame:
    """One row per period in which a store's attributes stayed the same, plus the unknown store.

    Successive versions with equal attributes make one period. Periods follow each other without gaps:
    ``valido_ate`` is the start of the next one and not part of the period, and NULL for the current one.
    """
    versions = store_attributes(registry.distinct(), "updated_at")
    per_store = Window.partitionBy("cod_loja").orderBy("updated_at")
    attributes = F.struct(*STORE_ATTRIBUTES)
    changed = versions.withColumn("before", F.lag(attributes).over(per_store)).where(
        F.col("before").isNull() | ~attributes.eqNullSafe(F.col("before"))
    )
    periods = changed.withColumn("valido_ate", F.lead("updated_at").over(per_store)).select(
        "cod_loja", *STORE_ATTRIBUTES, F.col("updated_at").alias("valido_de"), "valido_ate", F.col("valido_ate").isNull().alias("atual")
    )
    keyed = add_dense_key(periods, ["cod_loja", "valido_de"], "sk_loja_versao")
    return add_unknown_member(keyed, STORE_UNKNOWN | {"sk_loja_versao": -1, "atual": True})


def revenue_by_tier_at_order(wh: Warehouse, history: DataFrame) -> DataFrame:
    """Revenue per franchise tier that the store held when the order was placed, beside revenue by today's tier.

    Each store brings its few periods as one sorted list, so an order meets one row per store and looks its date
    up there. An order older than its store takes the store's first tier; one without a store or date has none.
    """
    period = F.struct("valido_de", "faixa_franquia")
    periods = history.where("sk_loja_versao != -1").groupBy("cod_loja").agg(F.sort_array(F.collect_list(period)).alias("periods"))
    stores = wh.dim_loja.select("sk_loja", "cod_loja", F.col("faixa_franquia").alias("now")).join(periods, "cod_loja", "left")
    begun = F.filter("periods", lambda p: p["valido_de"] <= F.col("dt_pedido"))
    held = F.when(F.size(begun) > 0, F.element_at(begun, -1)).otherwise(F.col("periods")[0])["faixa_franquia"]
    then = F.when((F.col("sk_loja") == -1) | F.col("dt_pedido").isNull(), F.lit(rules.UNKNOWN)).otherwise(held)
    pairs = (
        wh.fato_pedido.select("sk_loja", "dt_pedido", "vl_liquido")
        .join(sized(stores, known_rows(wh.dim_loja)), "sk_loja")
        .groupBy(then.alias("then"), "now")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("vl_liquido"), F.lit(0)).alias("value"))
    )
    value, nothing = F.col("value").cast("decimal(25,2)"), F.lit(0).cast("decimal(25,2)")

    def role(tier: str, orders: F.Column, at_order: F.Column, today: F.Column) -> F.Column:
        return F.struct(F.col(tier).alias("faixa_franquia"), orders.alias("orders"), at_order.alias("at_order"), today.alias("today"))

    roles = F.array(role("then", F.col("orders"), value, nothing), role("now", F.lit(0).cast("long"), nothing, value))
    tiers = pairs.select(F.inline(roles)).groupBy("faixa_franquia").agg(
        F.sum("orders").alias("pedidos_na_epoca"), F.sum("at_order").cast("decimal(25,2)").alias("faturamento_na_epoca"),
        F.sum("today").cast("decimal(25,2)").alias("faturamento_faixa_atual"),
    )
    total = F.sum("faturamento_na_epoca").over(Window.partitionBy())  # over one row per tier
    return tiers.select(
        "faixa_franquia", "pedidos_na_epoca", "faturamento_na_epoca",
        share("faturamento_na_epoca", total).alias("percentual_na_epoca"), "faturamento_faixa_atual",
    )


def monthly_revenue_restatement(orders: DataFrame) -> DataFrame:
    """Each order month's revenue as known when the month closed, beside what is known now.

    A month closes at midnight before the next. A snapshot is in its month's closed book if it was extracted before the
    closing and the order's next snapshot was not; so one pass over the snapshots settles all closings at once.
    """
    one_order = Window.partitionBy("order_no")
    by_version = one_order.orderBy(version_of(orders.columns, "order_no", "extracted_at"))
    snapshots = orders.select(
        "order_no", "extracted_at",
        parse_month_first_timestamp("ordered_at").alias("ordered"),
        parse_money("net_value").alias("value"),
        F.lead("extracted_at").over(by_version).alias("replaced_at"),
        F.min("extracted_at").over(one_order).alias("first_seen"),
    ).where("ordered IS NOT NULL")
    closing = F.add_months(F.trunc("ordered", "month"), 1).cast("timestamp_ntz")
    current = F.col("replaced_at").isNull()
    closed = (F.col("extracted_at") < closing) & (current | (F.col("replaced_at") >= closing))

    def total(book: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(book, F.col("value"))), F.lit(0)).cast("decimal(25,2)")

    months = snapshots.where(closed | current).groupBy(F.date_format("ordered", "yyyy-MM").alias("ano_mes")).agg(
        F.count_if(closed).alias("pedidos_fechamento"), total(closed).alias("faturamento_fechamento"),
        F.count_if(current).alias("pedidos_atual"), total(current).alias("faturamento_atual"),
        F.count_if(current & (F.col("first_seen") >= closing)).alias("pedidos_tardios"),
    )
    return months.withColumn("ajuste", (F.col("faturamento_atual") - F.col("faturamento_fechamento")).cast("decimal(26,2)"))
