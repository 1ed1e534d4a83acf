"""Raw extracts read with declared schemas and landed as staging tables.

Schemas are never inferred, so a column that is blank everywhere is still
text.  Staging keeps every row and every character; a missing text value is
stored as ``''``, the staging convention for missing.  CSV and Parquet
extracts are both accepted.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.sources.tables import refresh_table


def read_declared(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    rename: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an extract with a declared schema, never inferring one.

    ``rename`` maps source headers (which may hold spaces, dots or ``$``) to the
    declared names.  CSV files are read as text with a header row; empty fields
    come back as NULL and become ``''`` when landed as staging.  Quoted cells may hold
    line breaks, so a file is read by one task; the option ``multiLine="false"`` lets
    files without such cells be split.
    """
    back = {v: k for k, v in (rename or {}).items()}
    source_schema = StructType(
        [StructField(back.get(f.name, f.name), f.dataType, True) for f in schema.fields]
    )
    reader = spark.read.options(**(options or {})).schema(source_schema)
    if fmt == "csv":
        # Columns are found by header name, whatever their order; a missing one is an error.
        text = spark.read.options(header="true", escape='"', multiLine="true").options(**(options or {})).csv(path)
        raw = text.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in source_schema.fields])
    else:
        raw = reader.format(fmt).load(path)
    if not rename:
        return raw
    return raw.select(*[F.col(f"`{c}`").alias(rename.get(c, c)) for c in raw.columns])


def _header(spark: SparkSession, path: str) -> list[str]:
    """The column names in a CSV file's first line, read on whatever file system Spark reaches the file by."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(hadoop_path)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return next(csv.reader([(line or "").removeprefix("\ufeff")]), [])


def read_csv_deliveries(
    spark: SparkSession, folder: str, schema: StructType, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """All CSV files of a folder as one table with the declared columns, whatever their order in each file.

    ``headers`` maps declared names to those in the files. Files whose headers agree are read together.
    Undeclared columns are ignored; a file that lacks a declared one raises a ValueError that names both.
    Texts are taken as they are, line breaks and outer spaces included; an empty field is NULL.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    entries = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    files = sorted(e.getPath().toString() for e in entries if e.isFile() and not e.getPath().getName().startswith(("_", ".")))
    alike: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        names = tuple(_header(spark, file))
        for field in schema.fields:
            wanted = (headers or {}).get(field.name, field.name)
            if wanted not in names:
                raise ValueError(f"column {wanted!r} ({field.name}) is missing from {file}")
        alike.setdefault(names, []).append(file)
    read = spark.createDataFrame([], schema)
    for names, group in alike.items():
        # Columns are read by place under neutral names, since headers may hold dots or repeat.
        text = spark.read.csv(
            group, schema=", ".join(f"c{i} string" for i in range(len(names))), header=True, multiLine=True, escape='"', encoding="UTF-8"
        )
        places = {name: f"c{i}" for i, name in reversed(list(enumerate(names)))}
        read = read.unionByName(
            text.select(*[F.col(places[(headers or {}).get(f.name, f.name)]).cast(f.dataType).alias(f.name) for f in schema.fields])
        )
    return read


def blanks_as_empty(df: DataFrame) -> DataFrame:
    """Missing text becomes ``''``; non-text columns are left as they are."""
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def land_staging(df: DataFrame, path: str | None = None) -> DataFrame:
    """Staging form of an extract (blanks as ``''``), written to ``path`` when given."""
    staged = blanks_as_empty(df)
    if path is None:
        return staged
    refresh_table(staged, path)
    return df.sparkSession.read.parquet(path)
