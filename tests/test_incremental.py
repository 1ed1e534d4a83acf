"""Batch merges and the streaming upsert end where a full build ends, and reruns change nothing."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import diff
from starmart.plans import dimensions, fact, incremental, schemas
from starmart.plans.warehouse import RawTables, read_raw
from starmart.plans.stored_fact import StoredFact
from starmart.streaming.order_fact import maintain_order_fact, order_stream

FACT_COLS_BUT_KEY = [
    "numero_pedido", "sk_tempo_pedido", "sk_tempo_entrega", "sk_loja", "sk_categoria", "houve_desconto",
    "canal_pedido", "dt_pedido", "qt_itens", "vl_liquido", "dias_integracao_separacao", "dias_separacao_nota",
    "dias_nota_despacho", "dias_despacho_entrega", "dias_total_ate_entrega",
]


@pytest.fixture(scope="module")
def raw(spark, data_dir) -> RawTables:
    return read_raw(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def full_fact(raw):
    dl = dimensions.build_store_dim(raw.store_registry)
    dc = dimensions.build_category_dim(raw.order_extract)
    return fact.build_order_fact(raw.order_extract, raw.store_alias, dl, dc)


@pytest.fixture()
def stored(spark, raw, scratch):
    """An empty stored fact."""
    dims = dimensions.build_store_dim(raw.store_registry), dimensions.build_category_dim(raw.order_extract)
    return StoredFact(spark, os.path.join(scratch, "fato"), raw.store_alias, *dims)


def rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_upsert_ends_like_a_full_build(spark, raw, full_fact, scratch):
    got = incremental.upsert_order_fact_by_day(spark, raw, os.path.join(scratch, "a"))
    assert diff(rows(got, FACT_COLS_BUT_KEY), rows(full_fact, FACT_COLS_BUT_KEY)) == ""
    keys = got.agg(F.min("sk_pedido"), F.max("sk_pedido"), F.count_distinct("sk_pedido"), F.count(F.lit(1))).first()
    assert keys[0] == 1 and keys[1] == keys[2] == keys[3]
    again = incremental.upsert_order_fact_by_day(spark, raw, os.path.join(scratch, "a"))
    assert diff(rows(again, ["sk_pedido", *FACT_COLS_BUT_KEY]), rows(got, ["sk_pedido", *FACT_COLS_BUT_KEY])) == ""


def test_day_chunks_give_the_same_keys_as_one_merge(spark, raw, scratch):
    one = incremental.upsert_order_fact_by_day(spark, raw, os.path.join(scratch, "one"))
    chunked = incremental.upsert_order_fact_by_day(spark, raw, os.path.join(scratch, "chunks"), days_per_merge=60)
    cols = ["sk_pedido", *FACT_COLS_BUT_KEY]
    assert diff(rows(chunked, cols), rows(one, cols)) == ""


def test_initial_keys_follow_order_numbers_and_new_orders_come_after(spark, raw, scratch):
    got = incremental.upsert_order_fact_by_day(spark, raw, os.path.join(scratch, "k"))
    first_seen = raw.order_extract.groupBy("order_no").agg(F.min("extracted_at").alias("first"))
    initial = first_seen.where(F.col("first") < F.lit("2024-03-01").cast("timestamp_ntz"))
    n0 = initial.count()
    ranked = got.join(initial.withColumnRenamed("order_no", "numero_pedido"), "numero_pedido")
    ordered = [r.sk_pedido for r in ranked.orderBy("numero_pedido").collect()]
    assert ordered == list(range(1, n0 + 1))
    assert got.where(F.col("sk_pedido") > n0).count() == got.count() - n0


def test_store_dimension_merge_keeps_keys_and_equals_full_build(spark, raw, scratch):
    merged = incremental.merge_store_dim_changes(spark, raw, os.path.join(scratch, "dim"))
    full = dimensions.build_store_dim(raw.store_registry)
    cols = [c for c in full.columns if c != "sk_loja"]
    assert diff(rows(merged, cols), rows(full, cols)) == ""
    before = dimensions.build_store_dim(
        raw.store_registry.where(F.col("updated_at") < F.lit("2023-09-01").cast("timestamp_ntz"))
    )
    kept = dict(rows(before, ["cod_loja", "sk_loja"]))
    now = dict(rows(merged, ["cod_loja", "sk_loja"]))
    assert all(now[c] == k for c, k in kept.items())
    again = incremental.merge_store_dim_changes(spark, raw, os.path.join(scratch, "dim"))
    assert diff(rows(again, merged.columns), rows(merged, merged.columns)) == ""


def test_stream_in_several_batches_with_a_restart(spark, raw, full_fact, stored, scratch):
    src = os.path.join(scratch, "extract")
    ordered = raw.order_extract.withColumn("_m", F.date_format("extracted_at", "yyyy-MM"))
    months = sorted(r[0] for r in ordered.select("_m").distinct().collect())
    half = len(months) // 2
    for i, m in enumerate(months):
        part = ordered.where(F.col("_m") == m).drop("_m")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"part-{i:03d}"))

    def stage(upto):
        # the stream reads one flat folder, so month files are copied in as they "arrive"
        flat = os.path.join(scratch, "flat")
        os.makedirs(flat, exist_ok=True)
        for i in range(upto):
            folder = os.path.join(src, f"part-{i:03d}")
            for f in os.listdir(folder):
                if f.endswith(".parquet"):
                    target = os.path.join(flat, f"m{i:03d}-{f}")
                    if not os.path.exists(target):
                        with open(os.path.join(folder, f), "rb") as a, open(target, "wb") as b:
                            b.write(a.read())
        return flat

    root = os.path.join(scratch, "stream")
    for arrived in (half, len(months), len(months)):
        maintain_order_fact(stored, order_stream(spark, stage(arrived), max_files_per_trigger=2), root)
    got = stored.read()
    assert diff(rows(got, FACT_COLS_BUT_KEY), rows(full_fact, FACT_COLS_BUT_KEY)) == ""
    assert got.select("sk_pedido").distinct().count() == got.count()
    assert got.where(F.col("sk_pedido") < 1).count() == 0


def _halves(raw):
    late = F.pmod(F.xxhash64("order_no"), F.lit(2)) == 1
    return raw.order_extract.where(~late), raw.order_extract


def test_orders_delivered_later_for_a_merged_day_get_in(spark, raw, full_fact, scratch):
    first, everything = _halves(raw)
    root = os.path.join(scratch, "late")
    before = incremental.upsert_order_fact_by_day(spark, replace(raw, order_extract=first), root).select("numero_pedido", "sk_pedido")
    keys = dict(before.collect())
    got = incremental.upsert_order_fact_by_day(spark, replace(raw, order_extract=everything), root)
    assert diff(rows(got, FACT_COLS_BUT_KEY), rows(full_fact, FACT_COLS_BUT_KEY)) == ""
    assert keys.items() <= dict(got.select("numero_pedido", "sk_pedido").collect()).items()


def test_keys_do_not_depend_on_the_session_time_zone(spark, raw, scratch):
    usual, keys = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = incremental.upsert_order_fact_by_day(spark, raw, os.path.join(scratch, zone.replace("/", "-")))
            keys.append(sorted(got.select("numero_pedido", "sk_pedido").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)
    assert keys[0] == keys[1]


def test_registry_versions_delivered_later_are_merged(spark, raw, scratch):
    root = os.path.join(scratch, "stores")
    old = raw.store_registry.where(F.col("updated_at") < F.lit("2024-02-01").cast("timestamp_ntz"))
    incremental.merge_store_dim_changes(spark, replace(raw, store_registry=old), root)
    got = incremental.merge_store_dim_changes(spark, raw, root)
    full = dimensions.build_store_dim(raw.store_registry)
    columns = [c for c in full.columns if c != "sk_loja"]
    assert diff(rows(got, columns), rows(full, columns)) == ""


def test_stream_reads_a_folder_given_as_a_uri(spark, raw, stored, scratch):
    folder = os.path.join(scratch, "extract.parquet")
    raw.order_extract.limit(50).write.parquet(folder)
    maintain_order_fact(stored, order_stream(spark, f"file://{folder}"), os.path.join(scratch, "uri"))
    assert stored.read().count() == spark.read.parquet(folder).select("order_no").distinct().count()


def snapshots(spark, *rows):
    """Order snapshots made up for the test: number, hour of extraction and some columns."""
    made = [dict.fromkeys(incremental.ORDER_COLUMNS) | {"order_no": f"PD{n:06d}", "extracted_at": dt.datetime(2024, 5, 1, hour), **more} for n, hour, more in rows]
    return spark.createDataFrame([tuple(r[c] for c in incremental.ORDER_COLUMNS) for r in made], schemas.ORDER_EXTRACT)


def test_among_equally_late_snapshots_the_greater_one_stays(spark, stored):
    lower, greater = {"invoiced_on": "2024-04-02"}, {"picked_on": "2024-04-02"}
    stored.merge(snapshots(spark, (1, 5, lower)), ["a"])
    # The date moved to another column and nothing else changed.
    assert stored.merge(snapshots(spark, (1, 5, greater)), ["b"])
    before = stored.table.read().inputFiles()
    assert not stored.merge(snapshots(spark, (1, 5, lower), (1, 4, {"picked_on": "2024-04-09"})), ["c"])
    assert stored.table.read().inputFiles() == before
    assert stored.table.read().select("picked_on", "invoiced_on").collect() == [("2024-04-02", None)]
    assert stored.table.batches() == {"a", "b", "c"}


def test_a_batch_rewrites_only_the_ranges_it_changes(spark, stored):
    stored.merge(snapshots(spark, *[(n, 1, {"net_value": "10"}) for n in range(500)]), ["load"])
    before = set(stored.table.read().inputFiles())
    assert stored.gap_counts().collect()[3].quantidade == 0
    stored.merge(snapshots(spark, (7, 2, {"net_value": "25"}), (8, 2, {}), (9, 0, {"net_value": "1"}), (900, 2, {"net_value": "3"})), ["day"])
    after = set(stored.table.read().inputFiles())
    assert len(before & after) >= 0.8 * len(before)
    got = {r.numero_pedido: (r.sk_pedido, r.vl_liquido) for r in stored.read().collect()}
    assert len(got) == 501 and got["PD000007"] == (8, 25) and got["PD000009"] == (10, 10) and got["PD000900"] == (501, 3)
    assert [r.quantidade for r in stored.gap_counts().collect()] == [501, 501, 501, 1]


def test_renumbered_stores_reach_the_stored_fact(spark, raw, stored, scratch):
    named = [(n, 1, {"store_name": r.store_name}) for n, r in enumerate(raw.store_registry.select("store_name").distinct().limit(9).collect())]
    stored.merge(snapshots(spark, *named), ["a"])
    old = dict(stored.read().select("numero_pedido", "sk_loja").collect())
    _, dim_loja, dim_categoria = stored.lookups
    moved = dim_loja.withColumn("sk_loja", F.when(F.col("sk_loja") > 0, F.col("sk_loja") + 1000).otherwise(F.col("sk_loja")))
    again = StoredFact(spark, stored.table.root, raw.store_alias, moved, dim_categoria)
    again.refresh_keys()
    assert dict(again.read().select("numero_pedido", "sk_loja").collect()) == {n: k + 1000 if k > 0 else k for n, k in old.items()}


def test_counts_survive_a_stop_between_merge_and_publishing(spark, stored, scratch):
    folder = os.path.join(scratch, "extract.parquet")
    snapshots(spark, (1, 1, {"net_value": "5"}), (2, 1, {}), (2, 2, {"net_value": "6"}), (3, 1, {})).write.parquet(folder)

    def stop():
        raise RuntimeError("stopped for the test")

    published = []
    with pytest.raises(StreamingQueryException):
        maintain_order_fact(stored, order_stream(spark, folder), os.path.join(scratch, "run"), stop)
    maintain_order_fact(
        stored, order_stream(spark, folder), os.path.join(scratch, "run"), lambda: published.append([r.quantidade for r in stored.gap_counts().collect()])
    )
    assert published == [[3, 3, 3, 1]] and stored.read().count() == 3


def test_only_snapshots_and_keys_are_shuffled_to_their_ranges(spark, stored, monkeypatch):
    placed, commit = [], stored.table.commit
    monkeypatch.setattr(stored.table, "commit", lambda rows, *a, **b: placed.append(set(rows.columns)) or commit(rows, *a, **b))
    stored.merge(snapshots(spark, (1, 1, {"net_value": "5"}), (2, 1, {})), ["a"])
    stored.merge(snapshots(spark, (1, 2, {"net_value": "6"}), (3, 2, {})), ["b"])
    assert placed == [{*incremental.ORDER_COLUMNS, "sk_pedido"}] * 2
    assert sorted(stored.read().select("numero_pedido", "sk_pedido", "vl_liquido").collect()) == [("PD000001", 1, 6), ("PD000002", 2, None), ("PD000003", 3, None)]
