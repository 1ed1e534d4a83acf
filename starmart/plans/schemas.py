"""Declared schemas of the raw extracts and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


ORDER_EXTRACT = StructType(
    _text(
        "order_no", "ordered_at", "integrated_at", "store_code", "store_name", "category",
        "discount", "channel", "items", "net_value", "picked_on", "invoiced_on",
        "dispatched_on", "delivered_on",
    )
    + [StructField("extracted_at", TimestampNTZType(), True)]
)

# Column names of the order system's own files.
ORDER_FILE_HEADERS = {
    "order_no": "NumeroPedido",
    "ordered_at": "DtHoraPedido",
    "integrated_at": "DtHoraIntegracaoERP",
    "store_code": "Cod Loja",
    "store_name": "Loja-Nome",
    "category": "CategoriaProduto",
    "discount": "HouveDesconto",
    "channel": "CanalPedido",
    "items": "QTD.Itens",
    "net_value": "ValorLiquidoPedido(R$)",
    "picked_on": "Dt Separacao Estoque",
    "invoiced_on": "DtNotaFiscal",
    "dispatched_on": "Dt_Despacho_Transportadora",
    "delivered_on": "DtEntregaCliente",
}

STORE_REGISTRY = StructType(
    _text(
        "store_code", "store_name", "city", "state", "mesoregion", "city_population",
        "sales_area_m2", "franchise_tier", "store_format",
    )
    + [StructField("updated_at", TimestampNTZType(), True)]
)

STORE_REGION_MAP = StructType(
    _text("store_code", "region_code", "region_name", "regional", "households", "weight")
)

STORE_ALIAS = StructType(_text("alias_name", "canonical_name"))

RAW_SCHEMAS = {
    "order_extract": ORDER_EXTRACT,
    "store_registry": STORE_REGISTRY,
    "store_region_map": STORE_REGION_MAP,
    "store_alias": STORE_ALIAS,
}

DIM_TEMPO = StructType(
    [
        StructField("sk_tempo", IntegerType()),
        StructField("data", DateType()),
        StructField("ano", IntegerType()),
        StructField("mes", IntegerType()),
        StructField("dia", IntegerType()),
        StructField("ano_mes", StringType()),
        StructField("nome_mes", StringType()),
        StructField("trimestre", IntegerType()),
        StructField("dia_semana", StringType()),
        StructField("fim_de_semana", StringType()),
    ]
)

DIM_LOJA = StructType(
    [StructField("sk_loja", IntegerType())]
    + _text("cod_loja", "chave_loja", "nome_loja", "cidade", "uf", "mesorregiao")
    + [StructField("populacao_cidade", IntegerType()), StructField("area_venda_m2", IntegerType())]
    + _text("porte", "faixa_franquia", "formato_loja")
)

DIM_CATEGORIA = StructType(
    [StructField("sk_categoria", IntegerType())] + _text("categoria_origem", "nome_categoria", "grupo_categoria")
)

DIM_PRACA = StructType(
    [StructField("sk_praca", IntegerType())]
    + _text("cod_praca", "nome_praca", "regional")
    + [StructField("domicilios_com_pet", IntegerType())]
)

BRIDGE_LOJA_PRACA = StructType(
    [
        StructField("cod_loja", StringType()),
        StructField("sk_praca", IntegerType()),
        StructField("fator_publico", DecimalType(6, 4)),
    ]
)

LAG_COLUMNS = (
    "dias_integracao_separacao",
    "dias_separacao_nota",
    "dias_nota_despacho",
    "dias_despacho_entrega",
    "dias_total_ate_entrega",
)

FATO_PEDIDO = StructType(
    [
        StructField("sk_pedido", LongType()),
        StructField("numero_pedido", StringType()),
        StructField("sk_tempo_pedido", IntegerType()),
        StructField("sk_tempo_entrega", IntegerType()),
        StructField("sk_loja", IntegerType()),
        StructField("sk_categoria", IntegerType()),
        StructField("houve_desconto", StringType()),
        StructField("canal_pedido", StringType()),
        StructField("dt_pedido", TimestampNTZType()),
        StructField("qt_itens", IntegerType()),
        StructField("vl_liquido", DecimalType(15, 2)),
    ]
    + [StructField(c, IntegerType()) for c in LAG_COLUMNS]
)

# Declared text lengths of the fact (VARCHAR limits of the model).
FATO_TEXT_LIMITS = {"numero_pedido": 20, "houve_desconto": 15, "canal_pedido": 20}
