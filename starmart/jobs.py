"""Named jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw extracts as ``order_extract.parquet``,
``store_registry.parquet``, ``store_region_map.parquet`` and
``store_alias.parquet``.  Jobs that write (staging, warehouse, report and audit
outputs) write under the shared folder named by ``spark.checkpoint.dir`` (or
``starmart.output.dir``), one folder per source and job, replaced on rerun.
Every job returns a DataFrame; nothing is collected here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    clean_name,
    date_key,
    match_key,
    parse_decimal_text,
    parse_grouped_int,
    parse_iso_date,
    parse_money,
    parse_month_first_timestamp,
    parse_whole_number,
)
from starmart.functions.rules import band
from starmart.operators.sketches import approx_distinct_per_column, approx_quantiles_by_group
from starmart.plans import (
    audits, cleansing, comparisons, deliveries, dimensions, fact, history, incremental, reports, rules, schemas, similarity,
)
from starmart.plans.warehouse import (
    RawTables,
    Warehouse,
    build_warehouse_frames,
    load_warehouse,
    read_raw,
    write_warehouse,
)
from starmart.session import output_root
from starmart.sources.staging import land_staging, read_csv_deliveries
from starmart.sources.tables import refresh_table
from starmart.operators.quality import row_counts


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return read_raw(spark, source_dir)


def _warehouse(spark: SparkSession, source_dir: str, with_order_key: bool = False) -> tuple[RawTables, Warehouse]:
    raw = _raw(spark, source_dir)
    return raw, build_warehouse_frames(spark, raw, with_order_key=with_order_key)


# ---------------------------------------------------------------- ingestion


def _ingest(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    raw = getattr(_raw(spark, source_dir), name)
    return land_staging(raw, os.path.join(output_root(spark, source_dir, "staging"), name))


def ingest_order_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order extract landed as staging text: every row and character kept, NULL as ''."""
    return _ingest(spark, source_dir, "order_extract")


def ingest_store_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store registry landed as staging, every version and repeat kept."""
    return _ingest(spark, source_dir, "store_registry")


def ingest_store_region_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store to service-region spreadsheet landed as staging text."""
    return _ingest(spark, source_dir, "store_region_map")


def ingest_store_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hand-kept store-name misspellings landed as staging text."""
    return _ingest(spark, source_dir, "store_alias")


def load_csv_staging(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """CSV deliveries landed as the four staging tables, replaced on rerun; returns the order table.

    ``deliveries_dir`` holds a folder of CSV files per extract. Columns are found by header name; order
    files use the order system's own names.
    """
    root = output_root(spark, deliveries_dir, "staging")
    for name, schema in schemas.RAW_SCHEMAS.items():
        headers = schemas.ORDER_FILE_HEADERS if name == "order_extract" else None
        land_staging(read_csv_deliveries(spark, os.path.join(deliveries_dir, name), schema, headers), os.path.join(root, name))
    return spark.read.parquet(os.path.join(root, "order_extract"))


# ---------------------------------------------------------------- row-level cleansing


def null_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank and dash placeholders of the order extract become NULL (never zero)."""
    return cleansing.null_sentinels(_raw(spark, source_dir).order_extract)


def parse_order_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-first 12-hour order and integration times as wall-clock timestamps."""
    o = _raw(spark, source_dir).order_extract
    return o.select(
        "order_no", "extracted_at",
        parse_month_first_timestamp("ordered_at").alias("ordered_at_ts"),
        parse_month_first_timestamp("integrated_at").alias("integrated_at_ts"),
    )


def parse_milestone_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four ISO logistics milestones as dates, NULL while open or unparseable."""
    o = _raw(spark, source_dir).order_extract
    return o.select("order_no", "extracted_at", *[parse_iso_date(src).alias(out) for src, out in cleansing.MILESTONES])


def derive_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """YYYYMMDD keys of the order date and the delivery date, -1 when missing."""
    o = _raw(spark, source_dir).order_extract
    return o.select(
        "order_no", "extracted_at",
        date_key(F.to_date(parse_month_first_timestamp("ordered_at"))).alias("sk_tempo_pedido"),
        date_key(parse_iso_date("delivered_on")).alias("sk_tempo_entrega"),
    )


def parse_money_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mixed-format net order values as exact two-place decimals."""
    o = _raw(spark, source_dir).order_extract
    return o.select("order_no", "extracted_at", "net_value", parse_money("net_value").alias("vl_liquido"))


def parse_item_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item quantities as integers, blanks and dashes as NULL."""
    o = _raw(spark, source_dir).order_extract
    return o.select("order_no", "extracted_at", "items", parse_whole_number("items").alias("qt_itens"))


def parse_household_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pet-household counts with thousand-separator dots as integers."""
    m = _raw(spark, source_dir).store_region_map
    return m.select("store_code", "region_code", "households", parse_grouped_int("households").alias("domicilios"))


def parse_bridge_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audience weights as four-place decimal fractions, never scaled by 100."""
    m = _raw(spark, source_dir).store_region_map
    return m.select(
        "store_code", "region_code", "weight", parse_decimal_text("weight", "decimal(6,4)").alias("fator_publico")
    )


def store_size_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales area of each registry version and its store size band."""
    r = _raw(spark, source_dir).store_registry
    area = parse_whole_number("sales_area_m2")
    return r.select(
        "store_code", "updated_at", "sales_area_m2", area.alias("area_venda_m2"),
        band(area, rules.SIZE_BANDS, rules.UNKNOWN).alias("porte"),
    )


def milestone_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four stage lead times and the total, in calendar days from the ERP integration date."""
    o = cleansing.with_lags(_raw(spark, source_dir).order_extract)
    return o.select("order_no", "extracted_at", *[F.col(c) for c in cleansing.lag_columns()])


def store_match_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upper-case, accent-free match key of each typed store name."""
    o = _raw(spark, source_dir).order_extract
    return o.select("order_no", "extracted_at", "store_name", match_key("store_name").alias("chave"))


def classify_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical category and group of each raw category spelling."""
    o = cleansing.classify_category(_raw(spark, source_dir).order_extract)
    return o.select("order_no", "extracted_at", "category", "nome_categoria", "grupo_categoria")


def classify_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical sales channel of each raw channel spelling."""
    o = _raw(spark, source_dir).order_extract
    return o.select("order_no", "extracted_at", "channel", cleansing.channel_label().alias("canal_pedido"))


def normalize_discount_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount flag spellings to Sim, Nao or Nao Informado."""
    o = _raw(spark, source_dir).order_extract
    return o.select("order_no", "extracted_at", "discount", cleansing.discount_label().alias("houve_desconto"))


def clean_store_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literal store-name cleaning: trim, drop '/SC', halve double spaces."""
    o = _raw(spark, source_dir).order_extract
    return o.select(
        "order_no", "extracted_at", "store_name", clean_name("store_name", rules.STORE_NAME_SUFFIX).alias("nome_limpo")
    )


def apply_store_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned store names with known misspellings replaced by the registry name."""
    raw = _raw(spark, source_dir)
    o = cleansing.resolve_store_names(raw.order_extract, raw.store_alias)
    return o.select("order_no", "extracted_at", "nome_limpo", "nome_resolvido")


def resolve_store_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store surrogate key of each order row by cleaned, alias-resolved name."""
    raw = _raw(spark, source_dir)
    dim_loja = dimensions.build_store_dim(raw.store_registry)
    o = cleansing.resolve_store_key(raw.order_extract, raw.store_alias, dim_loja)
    return o.select("order_no", "extracted_at", "sk_loja")


def resolve_category_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category surrogate key of each order row by its untrimmed raw spelling."""
    raw = _raw(spark, source_dir)
    dim = dimensions.build_category_dim(raw.order_extract)
    o = cleansing.resolve_category_key(raw.order_extract, dim)
    return o.select("order_no", "extracted_at", "sk_categoria")


def current_order_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per order number, the latest extraction winning, with its snapshot count."""
    return fact.current_order_snapshots(_raw(spark, source_dir).order_extract)


def flag_unparseable_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of current values that are present but fail to parse (written beside the fact)."""
    current = fact.current_order_snapshots(_raw(spark, source_dir).order_extract)
    path = os.path.join(output_root(spark, source_dir, "warehouse"), "valores_nao_analisaveis")
    refresh_table(audits.flag_unparseable_values(current), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- dimensions and fact


def build_store_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state store dimension with match key, size band and unknown member (written)."""
    dim = dimensions.build_store_dim(_raw(spark, source_dir).store_registry)
    return _written(spark, source_dir, "dim_loja", dim)


def build_store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension with history: one row per period in which a store's attributes stayed the same (written)."""
    return _written(spark, source_dir, "dim_loja_historico", history.build_store_history(_raw(spark, source_dir).store_registry))


def build_calendar_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension from the first order day to the last delivery, with the unknown day (written)."""
    orders = _raw(spark, source_dir).order_extract
    ordered, delivered = parse_month_first_timestamp("ordered_at").cast("date"), parse_iso_date("delivered_on")
    first, last = orders.agg(F.min(ordered), F.max(F.greatest(ordered, delivered))).first()
    known = {} if first is None else {"start": first.isoformat(), "end": last.isoformat()}
    return _written(spark, source_dir, "dim_tempo_pedidos", dimensions.build_calendar_dim(spark, **known))


def build_category_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category dimension: one row per raw spelling key, classified (written)."""
    dim = dimensions.build_category_dim(_raw(spark, source_dir).order_extract)
    return _written(spark, source_dir, "dim_categoria", dim)


def build_region_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service-region dimension, one row per region code (written)."""
    dim = dimensions.build_region_dim(_raw(spark, source_dir).store_region_map)
    return _written(spark, source_dir, "dim_praca", dim)


def build_store_region_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted store to service-region bridge (region dimension built first; written)."""
    m = _raw(spark, source_dir).store_region_map
    bridge = dimensions.build_bridge(m, dimensions.build_region_dim(m))
    return _written(spark, source_dir, "bridge_loja_praca", bridge)


def build_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact from current snapshots, keys resolved, lags computed (written)."""
    raw = _raw(spark, source_dir)
    dim_loja = dimensions.build_store_dim(raw.store_registry)
    dim_categoria = dimensions.build_category_dim(raw.order_extract)
    f = fact.build_order_fact(raw.order_extract, raw.store_alias, dim_loja, dim_categoria)
    return _written(spark, source_dir, "fato_pedido", f)


def _written(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    path = os.path.join(output_root(spark, source_dir, "tables"), name)
    refresh_table(df, path)
    return spark.read.parquet(path)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write all six tables in dependency order; ``(tabela, linhas)`` per table."""
    raw = _raw(spark, source_dir)
    root = output_root(spark, source_dir, "warehouse")
    write_warehouse(build_warehouse_frames(spark, raw, with_order_key=True), root)
    return row_counts(load_warehouse(spark, root).tables())


# ---------------------------------------------------------------- reports


def _report(name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        _, wh = _warehouse(spark, source_dir)
        return getattr(reports, name)(wh)

    run.__name__ = name
    run.__doc__ = getattr(reports, name).__doc__
    return run


lead_time_by_store_size = _report("lead_time_by_store_size")
revenue_by_category = _report("revenue_by_category")
revenue_by_size_and_category = _report("revenue_by_size_and_category")
ticket_by_channel_and_discount = _report("ticket_by_channel_and_discount")
revenue_by_channel = _report("revenue_by_channel")
prorated_revenue_by_region = _report("prorated_revenue_by_region")
proration_proof = _report("proration_proof")
store_demand_per_capita = _report("store_demand_per_capita")
revenue_by_franchise_tier = _report("revenue_by_franchise_tier")
data_gap_report = _report("data_gap_report")
bottleneck_stage_by_size = _report("bottleneck_stage_by_size")
top_category_by_size = _report("top_category_by_size")
discount_uplift_by_channel = _report("discount_uplift_by_channel")
revenue_per_household = _report("revenue_per_household")
top_stores_by_demand = _report("top_stores_by_demand")
allocate_revenue_to_regions = _report("allocate_revenue_to_regions")
monthly_revenue_by_category = _report("monthly_revenue_by_category")
star_join_orders = _report("star_join_orders")
join_date_roles = _report("join_date_roles")
revenue_by_region_and_month = _report("revenue_by_region_and_month")
lead_time_trend_by_size = _report("lead_time_trend_by_size")
delivery_sla_by_region = _report("delivery_sla_by_region")


def revenue_by_tier_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per franchise tier that the store held when the order was placed, beside revenue by today's tier."""
    raw, wh = _warehouse(spark, source_dir)
    return history.revenue_by_tier_at_order(wh, history.build_store_history(raw.store_registry))


def monthly_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's revenue as known when the month closed and as known now, with late orders."""
    return history.monthly_revenue_restatement(_raw(spark, source_dir).order_extract)


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undelivered orders per store size and pending stage, with their value and waiting days."""
    return deliveries.open_order_backlog(*_warehouse(spark, source_dir))


def predict_delivery_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """A forecast delivery date for every order invoiced since July 2024, from earlier deliveries."""
    return deliveries.predict_delivery_dates(*_warehouse(spark, source_dir))


def discount_effect_like_for_like(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean order value with and without discount per channel, among like orders only."""
    return comparisons.discount_effect_like_for_like(_warehouse(spark, source_dir)[1])


def expansion_market_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities ranked as sites for the next store by items sold per thousand inhabitants."""
    return comparisons.expansion_market_ranking(_warehouse(spark, source_dir)[1])


def run_business_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, run the ten reports on the written tables, write each to its folder."""
    raw = _raw(spark, source_dir)
    root = output_root(spark, source_dir, "warehouse")
    write_warehouse(build_warehouse_frames(spark, raw, with_order_key=True), root)
    wh = load_warehouse(spark, root)
    out = output_root(spark, source_dir, "reports")
    written = {}
    for name, report in reports.REPORTS.items():
        path = os.path.join(out, name)
        refresh_table(report(wh), path)
        written[name] = spark.read.parquet(path)
    return row_counts(written, "relatorio", "linhas")


# ---------------------------------------------------------------- audits


def _audit(name: str, build):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        raw, wh = _warehouse(spark, source_dir)
        return build(raw, wh)

    run.__name__ = name
    run.__doc__ = getattr(audits, name).__doc__ or f"The {name.replace('_', ' ')} check over a fresh warehouse build."
    return run


audit_row_counts = _audit("audit_row_counts", lambda raw, wh: audits.audit_row_counts(raw, wh))
audit_category_domain = _audit("audit_category_domain", lambda raw, wh: audits.audit_category_domain(wh.dim_categoria))
find_unmapped_categories = _audit("find_unmapped_categories", lambda raw, wh: audits.find_unmapped_categories(wh.dim_categoria))
audit_rule_precedence = _audit("audit_rule_precedence", lambda raw, wh: audits.audit_rule_precedence(wh.dim_categoria))
audit_bridge_weights = _audit("audit_bridge_weights", lambda raw, wh: audits.audit_bridge_weights(wh.bridge_loja_praca))
audit_bridge_coverage = _audit(
    "audit_bridge_coverage", lambda raw, wh: audits.audit_bridge_coverage(wh.bridge_loja_praca, wh.dim_loja)
)
audit_unknown_members = _audit("audit_unknown_members", lambda raw, wh: audits.audit_unknown_members(wh))
audit_fact_grain = _audit("audit_fact_grain", lambda raw, wh: audits.audit_fact_grain(raw.order_extract, wh.fato_pedido))
audit_null_keys = _audit("audit_null_keys", lambda raw, wh: audits.audit_null_keys(wh.fato_pedido))
audit_orphan_keys = _audit("audit_orphan_keys", lambda raw, wh: audits.audit_orphan_keys(wh))
profile_unknown_usage = _audit("profile_unknown_usage", lambda raw, wh: audits.profile_unknown_usage(wh.fato_pedido))
audit_channel_label_present = _audit(
    "audit_channel_label_present", lambda raw, wh: audits.audit_channel_label_present(wh.fato_pedido)
)
audit_order_date_range = _audit("audit_order_date_range", lambda raw, wh: audits.audit_order_date_range(wh.fato_pedido))
audit_negative_lags = _audit("audit_negative_lags", lambda raw, wh: audits.audit_negative_lags(wh.fato_pedido))
reconcile_category_join_total = _audit(
    "reconcile_category_join_total",
    lambda raw, wh: audits.reconcile_category_join_total(wh.fato_pedido, wh.dim_categoria),
)
reconcile_allocation = _audit("reconcile_allocation", lambda raw, wh: audits.reconcile_allocation(wh))


def conform_fact_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared-schema violations of the keyed fact: duplicate keys, NULL keys, long texts."""
    _, wh = _warehouse(spark, source_dir, with_order_key=True)
    return audits.conform_fact_schema(wh.fato_pedido)


def profile_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct case- and accent-blind spellings of the four dirty order columns."""
    return audits.profile_spellings(_raw(spark, source_dir).order_extract)


def profile_blanks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank count and percentage per raw order column."""
    return audits.profile_blanks(_raw(spark, source_dir).order_extract)


def probe_date_masks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order timestamps parsable under the month-first and the day-first mask."""
    return audits.probe_date_masks(_raw(spark, source_dir).order_extract)


def run_audit_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the warehouse, run the audit suite on it and write the verdicts."""
    raw = _raw(spark, source_dir)
    root = output_root(spark, source_dir, "warehouse")
    write_warehouse(build_warehouse_frames(spark, raw, with_order_key=True), root)
    wh = load_warehouse(spark, root)
    path = os.path.join(output_root(spark, source_dir, "audits"), "verificacoes")
    refresh_table(audits.verdicts(raw, wh), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- approximate and matching jobs


def approx_profile_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct spellings per dirty column (within 5%)."""
    o = _raw(spark, source_dir).order_extract
    keys = {c: match_key(F.coalesce(F.col(c), F.lit(""))) for c in ("store_name", "category", "discount", "channel")}
    return approx_distinct_per_column(o, keys, "coluna", "grafias_aprox", rsd=0.01)


def approx_lead_time_median_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of total lead time per store size."""
    _, wh = _warehouse(spark, source_dir)
    rows = wh.fato_pedido.select("sk_loja", "dias_total_ate_entrega").where(F.col("dias_total_ate_entrega").isNotNull())
    joined = rows.join(reports._dim(wh.dim_loja, "sk_loja", "porte"), "sk_loja")
    return approx_quantiles_by_group(
        joined, "porte", "dias_total_ate_entrega", {"mediana_aprox": 0.5, "p90_aprox": 0.9}, "entregues"
    )


def suggest_store_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry stores within edit distance 2 of unresolved store-name spellings."""
    raw = _raw(spark, source_dir)
    return similarity.suggest_store_aliases(raw)


# ---------------------------------------------------------------- incremental and streaming


def upsert_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial fact load before the cutoff, then daily batches merged in order, keys stable."""
    raw = _raw(spark, source_dir)
    return incremental.upsert_order_fact_by_day(spark, raw, output_root(spark, source_dir, "upsert_order_fact"))


def merge_store_dim_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 merge of registry changes into the store dimension, keys kept stable."""
    raw = _raw(spark, source_dir)
    return incremental.merge_store_dim_changes(spark, raw, output_root(spark, source_dir, "merge_store_dim"))


def stream_order_fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact maintained from the extract read as a stream, restartable from its checkpoint."""
    from starmart.streaming.order_fact import run_order_fact_stream

    return run_order_fact_stream(spark, source_dir, output_root(spark, source_dir, "stream_order_fact"))


def stream_data_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-gap counts of current orders kept up to date from the extract read as a stream."""
    from starmart.streaming.order_fact import run_data_gap_stream

    return run_data_gap_stream(spark, source_dir, output_root(spark, source_dir, "stream_data_gap"))
