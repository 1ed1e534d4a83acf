"""Declared-schema ingestion: CSV and Parquet extracts land as the same staging table."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from compare import diff
from starmart.plans import schemas
from starmart.sources.staging import land_staging, read_csv_deliveries, read_declared


def test_csv_round_trip_keeps_text_and_fills_blanks(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd", "store_region_map.parquet")
    parquet = read_declared(spark, src, schemas.STORE_REGION_MAP)
    csv_path = os.path.join(scratch, "srm_csv")
    headers = {
        "store_code": "CodLoja", "region_code": "CodPraca", "region_name": "NomePraca", "regional": "Regional",
        "households": "DomiciliosComPet", "weight": "Percentual.Publico",
    }
    parquet.select(*[F.col(k).alias(v) for k, v in headers.items()]).write.option("header", "true").option(
        "emptyValue", ""
    ).csv(csv_path)
    from_csv = read_declared(spark, csv_path, schemas.STORE_REGION_MAP, fmt="csv", rename={v: k for k, v in headers.items()})
    assert from_csv.columns == [f.name for f in schemas.STORE_REGION_MAP.fields]
    a = [tuple(r) for r in land_staging(from_csv).collect()]
    b = [tuple(r) for r in land_staging(parquet).collect()]
    assert diff(a, b) == ""


def test_landing_replaces_on_rerun(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001", "store_alias.parquet")
    raw = read_declared(spark, src, schemas.STORE_ALIAS)
    out = os.path.join(scratch, "stg_alias")
    first = land_staging(raw, out).count()
    second = land_staging(raw, out).count()
    assert first == second == raw.count()


def test_csv_columns_are_found_by_name_whatever_their_order(spark, scratch):
    path = os.path.join(scratch, "aliases.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("canonical_name,alias_name\nLoja Norte,Lj Norte\n")
    got = read_declared(spark, path, schemas.STORE_ALIAS, fmt="csv")
    assert got.select("alias_name", "canonical_name").collect() == [("Lj Norte", "Loja Norte")]


def test_csv_cells_keep_their_line_breaks(spark, scratch):
    path = os.path.join(scratch, "notes.csv")
    with open(path, "w") as f:
        f.write('note,store\n"first\nsecond",a\nplain,b\n')
    got = read_declared(spark, path, StructType([StructField("store", StringType()), StructField("note", StringType())]), fmt="csv")
    assert {tuple(r) for r in got.collect()} == {("a", "first\nsecond"), ("b", "plain")}


def test_csv_deliveries_are_read_by_header(spark, scratch):
    schema = StructType([StructField("name", StringType()), StructField("qty", StringType()), StructField("at", TimestampNTZType())])
    headers = {"qty": "QTD.Itens"}
    folder = os.path.join(scratch, "deliveries")
    os.makedirs(folder)
    files = {
        "a.csv": 'at,name,extra,QTD.Itens\n2024-01-02 03:04:05.000006,"é, ""x""\nnext line",1, 2 \n',
        "b.csv": "﻿name,QTD.Itens,at\n,3,2024-01-02T00:00:00\n, ,\n",
        "c.csv": "QTD.Itens,at,name\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    got = read_csv_deliveries(spark, folder, schema, headers)
    assert got.schema == schema
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [('é, "x"\nnext line', " 2 ", dt.datetime(2024, 1, 2, 3, 4, 5, 6)), (None, "3", dt.datetime(2024, 1, 2)), (None, " ", None)], key=str
    )
    with open(os.path.join(folder, "d.csv"), "w", encoding="utf-8") as file:
        file.write("name,at\nx,\n")
    with pytest.raises(ValueError, match="QTD.Itens.*d.csv"):
        read_csv_deliveries(spark, folder, schema, headers)
