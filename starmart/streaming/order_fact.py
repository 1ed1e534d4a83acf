"""The order fact and its data-gap counts maintained from the order extract read as a stream.

The extract folder is read with Structured Streaming (declared schema, file source), and each micro-batch is
merged into the stored fact inside ``foreachBatch``. Progress is checkpointed by the stream, and every merged
batch is recorded with the fact, so a batch replayed after a failure is skipped: restarts neither lose
nor duplicate orders.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import dimensions, schemas
from starmart.plans.stored_fact import StoredFact
from starmart.plans.warehouse import RawTables, read_raw
from starmart.session import path_kind
from starmart.sources.tables import refresh_table


def order_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order extract at ``path`` as a streaming DataFrame.

    ``path`` is a folder of Parquet files, or a single file, which is then read
    as the files of its folder matching its name (new files of that name
    pattern, such as ``order_extract-2024-10-01.parquet``, join the stream).
    """
    reader = spark.readStream.schema(schemas.ORDER_EXTRACT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_kind(spark, path) == "folder":
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    stem, ext = os.path.splitext(name)
    return reader.option("pathGlobFilter", f"{stem}*{ext}").parquet(folder)


def maintain_order_fact(stored: StoredFact, source: DataFrame, root: str, after_merge: Callable[[], None] | None = None) -> None:
    """Merge all that the stream has into the stored fact; ``after_merge`` runs after every micro-batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        if name not in stored.table.batches():
            stored.merge(batch, [name])
        # Also for a replayed batch: the run may have stopped between the merge and what follows it.
        if after_merge is not None:
            after_merge()

    query = (
        source.writeStream.foreachBatch(merge)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _stored_fact(spark: SparkSession, raw: RawTables, root: str) -> StoredFact:
    dim_loja, dim_categoria = dimensions.build_store_dim(raw.store_registry), dimensions.build_category_dim(raw.order_extract)
    stored = StoredFact(spark, os.path.join(root, "fato"), raw.store_alias, dim_loja, dim_categoria)
    stored.refresh_keys()
    return stored


def run_order_fact_stream(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Stream ``source_dir``'s order extract into the stored fact; returns the fact after the stream."""
    stored = _stored_fact(spark, read_raw(spark, source_dir), root)
    maintain_order_fact(stored, order_stream(spark, os.path.join(source_dir, "order_extract.parquet")), root)
    return stored.read()


def run_data_gap_stream(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Keep the four data-gap counts of current orders up to date as the extract streams in.

    The counts come from the ranges of the fact that a micro-batch rewrites, and from what was counted
    in all others before.
    """
    stored, path = _stored_fact(spark, read_raw(spark, source_dir), root), os.path.join(root, "lacunas")

    def publish() -> None:
        refresh_table(stored.gap_counts(), path)

    maintain_order_fact(stored, order_stream(spark, os.path.join(source_dir, "order_extract.parquet")), root, publish)
    publish()
    return spark.read.parquet(path)
