"""Streaming daily job: reading lines consumed as they arrive, station-days kept current.

Lines land as Parquet files in a landing folder; Structured Streaming reads them oldest
file first and hands every micro-batch to :meth:`StationDayStore.merge`, which resolves
corrections by the lowest ``line_no`` per (station, datetime) whatever the arrival order,
absorbs lines arriving months late, and recomputes the later days whose 8-row windows a
late line reaches. Progress lives in the checkpoint folder, so a restarted query resumes
after the last committed micro-batch; a micro-batch re-run after a failure rewrites the
same partitions with the same content, so no row is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from smogcast.streaming.store import StationDayStore


def start(spark: SparkSession, landing_dir: str, schema: T.StructType, catalog: DataFrame, store: StationDayStore,
          checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming job over ``landing_dir`` (a static ``catalog`` gives city and state)."""
    store.initialize()
    lines = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .option("latestFirst", "false").parquet(landing_dir))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, catalog)

    writer = lines.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def run_available(spark: SparkSession, landing_dir: str, schema: T.StructType, catalog: DataFrame,
                  store: StationDayStore, checkpoint_dir: str, files_per_batch: int = 1) -> StationDayStore:
    """Process every file landed so far, then stop (a scheduled run of the streaming job)."""
    q = start(spark, landing_dir, schema, catalog, store, checkpoint_dir, files_per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return store
