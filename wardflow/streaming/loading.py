"""Incremental ingestion of CSV files as they land."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import sum_measures
from wardflow.operators.partitioning import spread
from wardflow.plans.model.file_rows import (
    clean_records,
    publish_accepted_and_quarantined,
)
from wardflow.plans.model.monthly import figure
from wardflow.sources.landing import list_csv_folder, read_listed_files
from wardflow.sources.manifest import Batch
from wardflow.sources.scratch import materialize_and_count
from wardflow.sources.tables import stream_table
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming.runner import run_stream

LIVE_RECORDS = "live_records"
LIVE_FILES = "live_files"
LIVE_STAGED = "live_stg_ae_data"
LIVE_QUARANTINE = "live_quarantine"


def append_files(files: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Append the files' staged and quarantined rows. Headers are parsed per file, so layouts can differ."""
    warehouse.append(LIVE_RECORDS, clean_records(spread(files)), batch=batch)
    if not warehouse.exists(LIVE_QUARANTINE):
        publish_accepted_and_quarantined(
            warehouse, LIVE_RECORDS, LIVE_STAGED, LIVE_QUARANTINE
        )


def append_new_files(
    folder: str, tick: DataFrame, warehouse: Warehouse, batch: Batch
) -> None:
    """Ingest new files from ``folder``. They are assigned to the batch first, so a replay reads the same files."""
    listing_df = list_csv_folder(warehouse.spark, folder).withColumn(
        "batch", F.lit(batch.number).cast("bigint")
    )
    assigned_df = warehouse.read(LIVE_FILES, or_empty=listing_df)
    new_files_df, count = materialize_and_count(
        listing_df.join(assigned_df.select("file_id"), "file_id", "left_anti")
    )
    if count:
        warehouse.append(LIVE_FILES, new_files_df, batch=batch)
    files_df, count = read_listed_files(
        warehouse.read(LIVE_FILES, or_empty=new_files_df).where(
            F.col("batch") == batch.number
        ),
        folder,
    )
    if count or not warehouse.exists(LIVE_QUARANTINE):
        append_files(
            files_df.select("file_id", "feed_id", "file_name", "landed_at", "csv_text"),
            warehouse,
            batch,
        )


def summarize_staged(staged_df: DataFrame) -> DataFrame:
    """Aggregate file counts, row counts, attendances and admissions by feed and month."""
    return (
        staged_df.select(
            "feed_id",
            "period_date",
            "file_id",
            figure("attendances"),
            figure("admissions"),
        )
        .groupBy("feed_id", "period_date")
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.count("*").alias("staged_rows"),
            *sum_measures("attendances", "admissions"),
        )
    )


def stream_load_files(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    csv_folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each CSV file to ``live_stg_ae_data`` as it lands, avoiding a full reload of the folder.

    Processed files are tracked in the checkpoint, or in ``live_files`` when ``csv_folder`` is set. Rejected rows
    go to ``live_quarantine``. Returns a summary of the staged table by feed and month.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if csv_folder:
        # Spark's file source would skip some files, so use a rate source as a trigger and list the folder per batch.
        source_df = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        batch_handler = partial(append_new_files, csv_folder)
    else:
        source_df = stream_table(spark, data_dir, "landed_files")
        batch_handler = append_files
    run_stream(
        source_df, warehouse, LIVE_RECORDS, batch_handler, every, store_batches=False
    )
    return summarize_staged(warehouse.read(LIVE_STAGED))
