"""Streaming ingestion of raw charge files.

Partner files land in a folder; a file stream picks up new files in micro-batches and
``foreachBatch`` merges them into the stored tables with the same idempotent merge the
batch jobs use. While it works off a backlog, it merges whenever the batches kept since
the last merge are several times as large as the state, and once more at the end. Progress is tracked
in the stream's checkpoint: after a stop, the stream restarts from the first unprocessed
file, and a micro-batch that is replayed because the stop came between storing its rows
and recording its progress changes nothing. Lateness never drops a row: the merge keeps
the newest version per transaction ID whenever it arrives, so no watermark is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.plans import finance, incremental
from premia.session import ensure_utc
from premia.sources import readers, schemas
from premia.sources.sinks import TableStore


def charge_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw charge files under ``landing_dir`` as a stream, in arrival order."""
    file_schema = spark.read.parquet(landing_dir).schema
    reader = spark.readStream.schema(file_schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def run_charge_stream(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                      keep_monthly: bool = False, close: DataFrame | None = None,
                      cfg: ReportingConfig = DEFAULT_CONFIG, max_files_per_trigger: int | None = 1,
                      available_now: bool = True):
    """Run the ingest stream; with ``available_now`` it stops once all files are in.

    Merges update the charge state and the monthly premiums, and with ``keep_monthly`` also
    the reconciliation when ``close`` is given. A stream that goes on merges every micro-batch
    at once; with ``available_now`` several are merged together. Returns the streaming query.
    """
    ensure_utc(spark)
    close = close if keep_monthly else None

    def apply(batch: DataFrame, batch_id: int) -> None:
        incremental.keep_arrivals(store, readers.conform(batch, schemas.PREMIUM_CHARGES, "premium_charges"))
        incremental.merge_arrivals(store, close, cfg, only_if_large=available_now)

    writer = (
        charge_file_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        incremental.merge_arrivals(store, close, cfg)
    return query


def stream_charge_ingest(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                         cfg: ReportingConfig = DEFAULT_CONFIG, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Bring the staged-charge state up to date with every landed file; returns it."""
    run_charge_stream(spark, landing_dir, store, checkpoint_dir, cfg=cfg,
                      max_files_per_trigger=max_files_per_trigger)
    return store.read(incremental.STATE_TABLE).select(*finance.STAGED_CHARGE_COLUMNS)


def stream_monthly_premiums(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                            cfg: ReportingConfig = DEFAULT_CONFIG, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Bring monthly premiums up to date with every landed file; returns them."""
    run_charge_stream(spark, landing_dir, store, checkpoint_dir, keep_monthly=True, cfg=cfg,
                      max_files_per_trigger=max_files_per_trigger)
    return store.read("monthly_premiums")
