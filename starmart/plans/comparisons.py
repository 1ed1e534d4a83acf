"""Comparisons that a plain average would get wrong: like orders only, and cities as markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exact_mean, round_ratio
from starmart.operators.lookup import known_rows, sized
from starmart.operators.metrics import resum, sums_and_counts
from starmart.plans.warehouse import Warehouse


def discount_effect_like_for_like(wh: Warehouse) -> DataFrame:
    """Per channel, the mean value of discounted orders beside that of like orders without discount.

    Orders are alike if channel, category, store size and number of items agree. Groups that hold only one kind are left
    out, and each other group's mean without discount counts as often as it has discounted orders.
    """
    kinds = {"Sim": "with", "Nao": "without"}
    counted = wh.fato_pedido.where(
        F.col("houve_desconto").isin(*kinds) & F.col("vl_liquido").isNotNull() & F.col("qt_itens").isNotNull()
    )
    columns = [f"{part}_{kind}" for kind in kinds.values() for part in ("n", "s")]
    per_key = counted.groupBy("canal_pedido", "sk_categoria", "sk_loja", "qt_itens").agg(
        *[
            total.alias(f"{part}_{kind}")
            for flag, kind in kinds.items()
            for part, total in (
                ("n", F.count_if(F.col("houve_desconto") == flag)),
                ("s", F.sum(F.when(F.col("houve_desconto") == flag, F.col("vl_liquido")))),
            )
        ]
    )
    named = per_key.join(sized(wh.dim_loja.select("sk_loja", "porte"), known_rows(wh.dim_loja)), "sk_loja").join(
        sized(wh.dim_categoria.select("sk_categoria", "nome_categoria"), known_rows(wh.dim_categoria)), "sk_categoria"
    )
    alike = named.groupBy("canal_pedido", "nome_categoria", "porte", "qt_itens").agg(*[F.sum(c).alias(c) for c in columns])
    weighted = F.col("n_with") * F.col("s_without").cast("double") / F.col("n_without")
    channels = alike.where("n_with > 0 AND n_without > 0").groupBy("canal_pedido").agg(
        F.sum("n_with").alias("pedidos_com_desconto"),
        (F.sum("s_with").cast("double") / F.sum("n_with")).alias("ticket_com_desconto"),
        (F.sum(weighted) / F.sum("n_with")).alias("ticket_sem_desconto_ajustado"),
    )
    return channels.withColumn("razao_ajustada", F.try_divide("ticket_com_desconto", "ticket_sem_desconto_ajustado"))


def expansion_market_ranking(wh: Warehouse) -> DataFrame:
    """Cities with stores, ranked by items sold per thousand inhabitants, with delivery speed and regional revenue.

    A city's revenue per household is that of the best service region that any of its stores serves. Each region is
    rated once over all its stores, so stores that share a region don't count it twice.
    """
    lags = ["dias_total_ate_entrega", "dias_nota_despacho"]
    totals = wh.fato_pedido.where("sk_loja != -1").groupBy("sk_loja").agg(
        F.sum("qt_itens").alias("items"), F.sum("vl_liquido").alias("value"), *sums_and_counts(lags)
    )
    columns = ["sk_loja", "cod_loja", "cidade", "uf", "populacao_cidade"]
    stores = totals.join(sized(wh.dim_loja.select(*columns), known_rows(wh.dim_loja)), "sk_loja")
    served = stores.select("cod_loja", "cidade", "uf", "value").join(sized(wh.bridge_loja_praca, known_rows(wh.bridge_loja_praca)), "cod_loja")
    households = sized(wh.dim_praca.select("sk_praca", "domicilios_com_pet"), known_rows(wh.dim_praca))
    regions = served.groupBy("sk_praca").agg(F.sum(F.col("value") * F.col("fator_publico")).alias("prorated")).join(households, "sk_praca")
    rated = regions.select("sk_praca", round_ratio("prorated", "domicilios_com_pet", 2, 20).alias("per_household"))
    best = served.select("cidade", "uf", "sk_praca").distinct().join(rated, "sk_praca").groupBy("cidade", "uf").agg(
        F.max("per_household").alias("receita_por_domicilio")
    )
    cities = stores.where("cidade IS NOT NULL").groupBy("cidade", "uf").agg(
        F.count("*").alias("lojas"), F.max("populacao_cidade").alias("populacao"), F.sum("items").alias("items"), *resum(lags)
    )
    same_city = cities["cidade"].eqNullSafe(best["cidade"]) & cities["uf"].eqNullSafe(best["uf"])
    measured = cities.join(best, same_city, "left").select(
        cities["cidade"], cities["uf"], "lojas", "populacao",
        round_ratio(F.col("items") * F.lit(1000), "populacao", 2, 20).alias("itens_por_mil_habitantes"),
        *[exact_mean(f"_s_{lag}", f"_n_{lag}", 1, 10).alias(name) for lag, name in zip(lags, ("tempo_medio_entrega_dias", "media_nota_despacho"))],
        "receita_por_domicilio",
    )
    # One row per city: few enough to be ranked together.
    place = F.rank().over(Window.orderBy(F.col("itens_por_mil_habitantes").desc_nulls_last()))
    return measured.select(F.when(F.col("itens_por_mil_habitantes").isNotNull(), place).alias("posicao"), *measured.columns)
