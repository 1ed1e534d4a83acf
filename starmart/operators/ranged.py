"""A Parquet table kept in ranges of its key, of which a merge writes only those it changes.

Every commit writes the changed ranges into a folder of its own and then appends to a small log, which
names the current folder of each range. A merge that stops before its log entry leaves the table as it
was. The log also keeps the batches applied, notes of the caller, and measures of every range, so that
totals over the whole table need no pass over its rows. Folders that no range uses any more may be
deleted by whoever looks after the storage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.session import path_kind

_LOG = "commit long, batches array<string>, notes map<string,string>, range string, folder string, measures map<string,long>"


class RangedTable:
    """The table under ``root``; ``key`` is a text column, and keys that share all but their last characters share a range."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark, self.root, self.key = spark, root, key
        self.log_path = os.path.join(root, "_log")

    def _log(self) -> DataFrame:
        if path_kind(self.spark, self.log_path) is None:
            return self.spark.createDataFrame([], _LOG)
        return self.spark.read.schema(_LOG).parquet(self.log_path)

    def last_commit(self) -> Row | None:
        """Number and notes of the newest commit."""
        return self._log().where("range IS NULL").orderBy(F.desc("commit")).select("commit", "notes").first()

    def batches(self) -> set[str]:
        """Names of all batches applied (one per batch, not per row)."""
        return {r[0] for r in self._log().select(F.explode("batches")).distinct().collect()}

    def _current(self) -> DataFrame:
        newest = F.max_by(F.struct("folder", "measures"), "commit").alias("newest")
        return self._log().where("range IS NOT NULL").groupBy("range").agg(newest).select("range", "newest.*")

    def totals(self) -> dict[str, int]:
        """The measures summed over the current ranges."""
        sums = self._current().select(F.explode("measures").alias("name", "value")).groupBy("name").agg(F.sum("value"))
        return dict(sums.collect())

    def read(self, ranges: Iterable[str] | None = None) -> DataFrame | None:
        """The current rows, or those of some ranges; None if there are none."""
        current = self._current() if ranges is None else self._current().where(F.col("range").isin(*ranges))
        paths = [os.path.join(r.folder, f"range={r.range}") for r in current.select("folder", "range").collect()]
        return self.spark.read.parquet(*paths) if paths else None

    def range_of(self, digits: int) -> Column:
        """A key's range: the key without its last ``digits`` characters, as a folder can be named."""
        shared = F.substring(F.col(self.key), F.lit(1), F.greatest(F.length(self.key) - digits, F.lit(0)))
        return F.concat(F.lit("r-"), F.regexp_replace(shared, "[^A-Za-z0-9]", "_"))

    def commit(
        self, rows: DataFrame | None, range_of: Column, batches: Iterable[str], notes: Mapping[str, str], measures: Mapping[str, Column],
        finish: Callable[[DataFrame], DataFrame] = lambda placed: placed,
    ) -> None:
        """Put ``rows`` in place of all ranges that they lie in, and record the batches as applied.

        ``finish`` works on the rows where they are written, with their range in the column ``range``, so that
        what it adds is not shuffled. It must leave the rows in their partitions.
        """
        last = self.last_commit()
        number = 1 if last is None else last.commit + 1
        entries = [(number, sorted(batches), dict(notes), None, None, None)]
        if rows is not None:
            folder = os.path.join(self.root, f"rows-{number:08d}-{uuid.uuid4().hex[:8]}")
            # A stated number of tasks, since adaptive execution would let one task write many small ranges in turn.
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            placed = finish(rows.withColumn("range", range_of).repartition(tasks, "range"))
            placed.write.partitionBy("range").parquet(folder)
            schema = StructType([*placed.drop("range").schema.fields, StructField("range", StringType())])
            written = self.spark.read.schema(schema).parquet(folder).groupBy("range").agg(*[c.alias(n) for n, c in measures.items()])
            entries += [(number, None, None, r.range, folder, {n: r[n] for n in measures}) for r in written.collect()]
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(self.log_path)
