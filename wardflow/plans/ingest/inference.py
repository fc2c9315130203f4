"""Infer column names and types for CSV folders with no declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.csv_text import DECIMAL_PATTERN, INTEGER_PATTERN
from wardflow.operators.joins import lookup_join
from wardflow.plans.ingest.load import read_landed_files
from wardflow.plans.ingest.records import is_csv_file, split_lines, with_header
from wardflow.sources.tables import read_table
from wardflow.sources.warehouse import Warehouse


def infer_columns(files: DataFrame) -> DataFrame:
    """Return the file count, non-empty value count and narrowest compatible type for each feed and column."""
    readable_files = with_header(files.where(is_csv_file())).where("header IS NOT NULL")
    files_with_columns = readable_files.selectExpr(
        "feed_id",
        "csv_text",
        "transform(header, (name, i) -> if(name != '' AND array_position(header, name) = i + 1, name, NULL)) AS names",
    )
    # Keep the header line: it is used to count files, including those with no records.
    cells = (
        split_lines(files_with_columns)
        .where("line != '' AND (line_no = 1 OR size(fields) = size(names))")
        .selectExpr(
            "feed_id", "line_no", "fields", "posexplode(names) AS (index, column_name)"
        )
        .where("column_name IS NOT NULL")
        .withColumn(
            "value", F.expr("if(line_no > 1, nullif(get(fields, index), ''), NULL)")
        )
    )
    value = F.col("value")
    type_rank = (
        F.when(value.isNull(), None)
        .when(value.rlike(rf"\A{INTEGER_PATTERN}\z"), 1)
        .when(value.rlike(rf"\A{DECIMAL_PATTERN}\z"), 2)
        .otherwise(3)
    )
    return (
        cells.withColumn("widening", type_rank)
        .groupBy("feed_id", "column_name")
        .agg(
            F.expr("count_if(line_no = 1) AS files"),
            F.expr("count(value) AS filled_values"),
            F.expr(
                "elt(coalesce(max(widening), 3), 'bigint', 'double', 'string') AS inferred_type"
            ),
        )
    )


def infer_raw_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Infer the columns and types of each feed's files, for tables with no declared schema.

    Every value is scanned, so a single ``n/a`` anywhere widens a column to string. Returns one row per feed and
    lowercase column name. ``load_domain`` loads a folder using this schema.
    """
    folders = read_table(spark, data_dir, "feeds").select("feed_id", "folder")
    columns = lookup_join(
        infer_columns(read_landed_files(spark, data_dir)), folders, ["feed_id"]
    )
    return columns.select(
        "feed_id", "column_name", "folder", "files", "filled_values", "inferred_type"
    )
