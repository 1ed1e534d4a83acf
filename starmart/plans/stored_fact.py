"""The order fact as a stored table that batches of order snapshots are merged into.

Each row holds the fact's columns and the snapshot they come from, so a merge can tell whether a newer snapshot
has arrived. A batch reads and writes only the ranges of order numbers that it changes. Only snapshots are
shuffled, once for each write; the fact's columns are derived where the rows are written. The counts of data
gaps are kept per range, so they stay current without a pass over the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.keys import add_dense_key
from starmart.operators.lookup import fits_broadcast, known_rows
from starmart.operators.ranged import RangedTable
from starmart.operators.snapshots import version_of
from starmart.plans import cleansing, fact, schemas
from starmart.plans.reports import gap_checks
from starmart.session import ensure_checkpoint_dir

SNAPSHOT = [f.name for f in schemas.ORDER_EXTRACT.fields]
FACT = [f.name for f in schemas.FATO_PEDIDO.fields]
#: Digits of the order numbers in one range, at most: a million orders fill a file or two.
_MOST_DIGITS = 6


def row_hash(*columns: str) -> F.Column:
    """A hash of a row's values that tells a NULL in one column from a NULL in another."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def _version() -> F.Column:
    return version_of(SNAPSHOT, "order_no", "extracted_at")


def _distinct(rows: DataFrame, value: F.Column) -> list[str]:
    return [r[0] for r in rows.select(value).distinct().collect()]


def _latest(snapshots: DataFrame, *keys: str) -> DataFrame:
    """The latest of each order's snapshots, all of which hold the order's key."""
    latest = snapshots.groupBy(*keys).agg(F.max(_version()).alias("latest"), F.max("sk_pedido").alias("sk_pedido"))
    return latest.select(*keys, "latest.*", "sk_pedido")


class StoredFact:
    """The fact under ``root``, with the dimensions and aliases by which its keys are found."""

    def __init__(self, spark: SparkSession, root: str, store_alias: DataFrame, dim_loja: DataFrame, dim_categoria: DataFrame):
        self.spark, self.table = spark, RangedTable(spark, root, "order_no")
        self.lookups = (store_alias, dim_loja, dim_categoria)
        tables = (cleansing.alias_table(store_alias), cleansing.store_lookup_table(dim_loja), cleansing.category_lookup_table(dim_categoria))
        self.small_lookups = all(map(fits_broadcast, tables, (None, known_rows(dim_loja), known_rows(dim_categoria))))
        sums = [t.agg(F.sum(row_hash(*t.columns).cast("decimal(38,0)"))).first()[0] for t in tables]
        #: Changes whenever some name may be given another key than before.
        self.lookup_state = " ".join(map(str, sums))

    def read(self) -> DataFrame:
        """The fact as it stands."""
        return self._stored(None).select(*FACT)

    def gap_counts(self) -> DataFrame:
        """The rows of the data-gap report, from the counts kept with the table."""
        totals = self.table.totals()
        rows = [(label, totals.get(f"gap{i}", 0)) for i, (label, _) in enumerate(gap_checks())]
        return self.spark.createDataFrame(rows, "o_que_ficou_de_fora string, quantidade long").coalesce(1)

    def merge(self, rows: DataFrame, batches: list[str], batch_col: str | None = None) -> bool:
        """Merge order snapshots; returns whether the table changed.

        A stored snapshot gives way only to a later one, or among equally late ones to the greater. Orders keep
        their key; new ones are numbered on from the greatest, by first batch, then order number.
        """
        latest = rows.repartition("order_no").groupBy("order_no").agg(
            F.max(_version()).alias("latest"), F.min(F.col(batch_col) if batch_col else F.lit("")).alias("first_batch")
        )
        last = self.refresh_keys()
        if last is None:
            keyed, added = self._with_keys(latest.withColumn("sk_pedido", F.lit(None).cast("long")), 1)
            # From 50 to 500 ranges, until these reach their greatest size.
            digits = min(len(str(added // 50)) - 1, _MOST_DIGITS)
            self._commit(keyed, digits, added, batches)
            return added > 0

        digits, last_key = int(last.notes["digits"]), int(last.notes["last_key"])
        range_of = self.table.range_of(digits)
        stored = self._stored(_distinct(rows, range_of))
        # Times and hashes tell almost always which snapshots are new, so that whole stored rows need not be shuffled.
        known = stored.select("order_no", "sk_pedido", F.col("extracted_at").alias("stored_at"), row_hash(*SNAPSHOT).alias("stored_hash"))
        ensure_checkpoint_dir(self.spark)
        compared = latest.join(known, "order_no", "left").withColumn("tied", F.col("latest.extracted_at") == F.col("stored_at"))
        changed = row_hash("order_no", *[f"latest.{c}" for c in SNAPSHOT if c != "order_no"]) != F.col("stored_hash")
        news = compared.where(F.expr("stored_at IS NULL OR latest.extracted_at > stored_at") | (F.col("tied") & changed)).checkpoint()
        tied = news.where("tied").select("order_no", "latest")
        if not tied.isEmpty():
            lesser = tied.join(stored.select("order_no", _version().alias("stored")), "order_no").where("latest <= stored")
            news = news.join(lesser.select("order_no"), "order_no", "left_anti")
        touched = _distinct(news, range_of)
        if not touched:
            self._commit(None, digits, last_key, batches)
            return False
        keyed, added = self._with_keys(news, last_key + 1)
        self._commit(self._stored(touched).select(*SNAPSHOT, "sk_pedido").unionByName(keyed), digits, last_key + added, batches)
        return True

    def refresh_keys(self) -> Row | None:
        """Derive the whole fact anew if stores, categories or aliases changed since the last commit, which is returned."""
        last = self.table.last_commit()
        if last is not None and last.notes["lookups"] != self.lookup_state:
            self._commit(self._stored(None).select(*SNAPSHOT, "sk_pedido"), int(last.notes["digits"]), int(last.notes["last_key"]), [])
        return last

    def _stored(self, ranges: list[str] | None) -> DataFrame:
        rows = self.table.read(ranges)
        columns = [*schemas.FATO_PEDIDO.fields, *schemas.ORDER_EXTRACT.fields]
        return self.spark.createDataFrame([], StructType(columns)) if rows is None else rows

    def _with_keys(self, orders: DataFrame, start: int) -> tuple[DataFrame, int]:
        """Snapshots with their order keys, and how many orders got a new one."""
        new = orders.where("sk_pedido IS NULL").select("first_batch", "order_no")
        keys = add_dense_key(new, ["first_batch", "order_no"], "new_key", dtype="bigint", start=start)
        joined = orders.join(keys.select("order_no", "new_key"), "order_no", "left")
        return joined.select("order_no", "latest.*", F.coalesce("sk_pedido", "new_key").alias("sk_pedido")), known_rows(keys)

    def _commit(self, snapshots: DataFrame | None, digits: int, last_key: int, batches: list[str]) -> None:
        """Write the latest of each order's keyed snapshots, with the fact's columns, in place of the ranges that they lie in."""
        notes = {"digits": str(digits), "last_key": str(last_key), "lookups": self.lookup_state}
        gaps = {f"gap{i}": F.count_if(condition) for i, (_, condition) in enumerate(gap_checks())}
        if snapshots is not None and not self.small_lookups:
            # Large lookup tables are joined by a shuffle, which has to come before the rows are placed.
            snapshots = self._derive(_latest(snapshots, "order_no"))
            self.table.commit(snapshots, self.table.range_of(digits), batches, notes, gaps)
            return
        self.table.commit(
            snapshots, self.table.range_of(digits), batches, notes, gaps, lambda placed: self._derive(_latest(placed, "range", "order_no"), "range")
        )

    def _derive(self, snapshots: DataFrame, *keep: str) -> DataFrame:
        """The fact's columns beside the snapshots and their order keys."""
        rows = fact.order_rows(snapshots, *self.lookups, keep=[*SNAPSHOT, "sk_pedido", *keep])
        return rows.select(*FACT, *SNAPSHOT, *keep)
