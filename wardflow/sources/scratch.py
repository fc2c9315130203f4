"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.filesystem import Location, UniqueFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folders: ContextVar[list[UniqueFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir and not spark_context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Location(spark, checkpoint_dir or f"file:{tempfile.gettempdir()}")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder on shared storage, deleted when its ``scratch_scope`` ends or, if unscoped, on application exit."""
    folder = UniqueFolder(get_checkpoint_dir(spark), f"wardflow-{purpose}-")
    if (tracked_folders := _scope_folders.get()) is None:
        folder.remove_on_exit()
    else:
        tracked_folders.append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate results created in this block on exit. They must not be read afterwards."""
    tracked_folders: list[UniqueFolder] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet on shared storage and reading it back.

    This truncates the lineage and gives the planner accurate size statistics for choosing broadcast joins.
    The data is read back with ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    return round_trip_parquet(rows, spark, create_scratch_folder(spark, "step"))


def materialize_and_aggregate(rows: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Return the materialized DataFrame followed by the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    metrics = (
        aggregate.alias(str(index)) for index, aggregate in enumerate(aggregates)
    )
    materialized_df = materialize(rows.observe(observation, *metrics))
    return materialized_df, *observation.get.values()


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and the number of rows matching ``condition``."""
    return materialize_and_aggregate(rows, F.count_if(F.expr(condition)))


def materialize_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def round_trip_parquet(
    rows: DataFrame, spark: SparkSession, empty_folder: str
) -> DataFrame:
    rows.write.parquet(empty_folder, mode="append")
    return spark.read.schema(rows.schema).parquet(empty_folder)
