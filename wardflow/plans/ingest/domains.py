"""Load a raw table for any *domain*: a folder of CSV files with arbitrary headers.

Any number of domains load in one pass. Each record stores its values in one array per data type, and the ``domains``
table lists each folder's column names in the same order. ``read_domain`` combines the two. Folder names are stored as
values rather than used as table names, so they cannot collide with a mart or another domain.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.errors import MissingInputError
from wardflow.operators.joins import LookupTable
from wardflow.operators.versions import upsert
from wardflow.plans.ingest.inference import infer_columns
from wardflow.plans.ingest.load import read_landed_files
from wardflow.plans.ingest.records import (
    fields_at,
    is_csv_file,
    is_record,
    split_lines,
    with_header,
)
from wardflow.reporting import report_findings
from wardflow.sources.catalog import quoted
from wardflow.sources.slots import find_first_free_slot, get_used_slots
from wardflow.sources.tables import read_table
from wardflow.sources.warehouse import Warehouse

DOMAINS = "domains"
DOMAIN_LOADS = "domain_loads"
DOMAIN_QUARANTINE = "domain_quarantine"

_TYPES = ("bigint", "double", "string")


def parse_domain_records(files: DataFrame, domains: LookupTable) -> DataFrame:
    """Parse each record into ``<type>_values``, or set ``rejected_line`` if its fields don't match the header."""
    lineage_columns = ["file_id", "feed_id", "folder", "file_name"]
    layouts = with_header(domains.join(files.where(is_csv_file()))).selectExpr(
        *lineage_columns,
        "csv_text",
        "array_size(header) AS width",
        *(
            f"transform({dtype}_columns, name -> int(array_position(header, name)) - 1) AS {dtype}_at"
            for dtype in _TYPES
        ),
    )
    matches_header = F.array_size("fields") == F.col("width")
    value_columns = (
        F.when(matches_header, fields_at(f"{dtype}_at").cast(f"array<{dtype}>")).alias(
            f"{dtype}_values"
        )
        for dtype in _TYPES
    )
    rejected_line = (
        F.when(matches_header, None).otherwise(F.col("line")).alias("rejected_line")
    )
    return (
        split_lines(layouts)
        .where(is_record())
        .select(*lineage_columns, "line_no", *value_columns, rejected_line)
    )


def load_domains(
    files: DataFrame, folders: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite each ``folder``'s table with the records from its ``feed_id``'s files and return the loaded rows."""
    column_name_exprs = (
        f"sort_array(collect_list(if(inferred_type = '{dtype}', column_name, NULL))) AS {dtype}_columns"
        for dtype in _TYPES
    )
    schemas = (
        folders.join(infer_columns(files), "feed_id", "left")
        .groupBy(folders.columns)
        .agg(*map(F.expr, column_name_exprs))
    )
    domains = LookupTable(schemas, ["feed_id"])
    slot = find_first_free_slot(get_used_slots(warehouse, DOMAINS))
    records = warehouse.store(
        _records_table_name(slot), parse_domain_records(files, domains)
    )
    domain_updates = domains.table.drop("feed_id").withColumn("slot", F.lit(slot))
    warehouse.replace(
        DOMAINS,
        upsert(
            warehouse.read(DOMAINS, or_empty=domain_updates), domain_updates, ["folder"]
        ),
    )

    count_exprs = F.expr("count_if(rejected_line IS NULL) AS loaded"), F.expr(
        "count(rejected_line) AS left_out"
    )
    counts = records.groupBy("folder").agg(*count_exprs)
    load_summary = (
        domain_updates.select("folder").join(counts, "folder", "left").fillna(0)
    )
    report_findings(
        warehouse,
        DOMAIN_LOADS,
        load_summary,
        "Loaded {loaded} rows of {folder} and left out {left_out}.",
        logging.INFO,
    )
    rejected_records = records.where("rejected_line IS NOT NULL").select(
        "folder", "file_name", "line_no", "rejected_line"
    )
    report_findings(
        warehouse,
        DOMAIN_QUARANTINE,
        rejected_records,
        "Line {line_no} of {folder}/{file_name} doesn't fit its header.",
    )
    value_columns = (f"{dtype}_values" for dtype in _TYPES)
    return records.where("rejected_line IS NULL").select(
        "file_id", "line_no", "feed_id", "folder", *value_columns
    )


def read_domain(warehouse: Warehouse, folder: str) -> DataFrame:
    """Read a loaded domain's raw table, with typed columns sorted by name in code point order."""
    domain = warehouse.read(DOMAINS).where(F.col("folder") == folder).first()
    if domain is None:
        raise MissingInputError(
            f"{warehouse.folder} has no domain {folder}; load it first."
        )
    column_exprs = {
        name: f"{dtype}_values[{index}]"
        for dtype in _TYPES
        for index, name in enumerate(domain[f"{dtype}_columns"])
    }
    is_valid_domain_record = (F.col("folder") == folder) & F.isnull("rejected_line")
    records = warehouse.read(_records_table_name(domain.slot)).where(
        is_valid_domain_record
    )
    return records.selectExpr(
        *(f"{column_exprs[name]} AS {quoted(name)}" for name in sorted(column_exprs))
    )


def _records_table_name(slot: int) -> str:
    return f"domain_records_{slot}"


def load_domain_tables(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    folder: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load each feed's folder into its own raw table, inferring the schema from its files.

    ``folder`` selects one feed's folder. If ``csv_folder`` is given, files are read from that path and the domain is
    named ``folder``, defaulting to the path's basename. Values are not trimmed or cleaned. Returns one row per loaded
    record, and writes row counts to ``domain_loads`` and rejected records to ``domain_quarantine``.
    """
    files = read_landed_files(spark, data_dir, csv_folder)
    if csv_folder:
        files = files.withColumn("feed_id", F.lit(0).cast("bigint"))
        folders = (
            spark.range(1)
            .toDF("feed_id")
            .withColumn("folder", F.lit(_resolve_domain_name(folder, csv_folder)))
        )
    else:
        folders = read_table(spark, data_dir, "feeds").select("feed_id", "folder")
        if folder is not None:
            folders = folders.where(F.col("folder") == folder)
            files = files.where(F.col("feed_id") == folders.select("feed_id").scalar())
    return load_domains(files, folders, warehouse or Warehouse.scratch(spark))


def load_domain(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    folder: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Return one domain's raw table in its own schema, loading it first if ``data_dir`` or ``csv_folder`` is given."""
    if folder is None and csv_folder is None:
        raise MissingInputError(
            "Give either a feed's folder or the path of a CSV folder."
        )
    warehouse = warehouse or Warehouse.scratch(spark)
    if data_dir or csv_folder:
        load_domain_tables(
            spark, data_dir, warehouse, folder=folder, csv_folder=csv_folder
        )
    return read_domain(warehouse, _resolve_domain_name(folder, csv_folder))


def _resolve_domain_name(folder: str | None, csv_folder: str | None) -> str:
    return csv_folder.rstrip("/").rpartition("/")[2] if folder is None else folder
