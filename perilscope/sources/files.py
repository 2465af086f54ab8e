"""CSV files: the landed disaster export (read) and report files (write)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perilscope.config import PAIR
from perilscope.functions.text import null_na_tokens
from perilscope.operators.clean import normalize_column_names, normalized_column_name
from perilscope.schemas import RAW_EVENTS

# Timestamps keep microseconds in the files this library writes and reads.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    # keep leading and trailing white space of text cells (the writer trims it by default)
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Fields may hold line breaks, so one task reads a whole CSV file; files are kept this short for it.
ROWS_PER_FILE = 100_000


def read_raw_events_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_EVENTS,
                        multiline: bool = True, timestamp_format: str = TIMESTAMP_FORMAT
                        ) -> DataFrame:
    """Read a headered disaster export with a declared schema (never inferred).

    Quoted fields may hold line breaks (``multiline``; such files are read whole per file, so
    large exports should land as many files).  Text cells equal to a missing-value token become
    null.  A missing path fails.
    """
    df = (spark.read.options(**{**CSV_OPTIONS, "timestampFormat": timestamp_format})
          .option("multiLine", str(multiline).lower())
          .option("mode", "FAILFAST")
          .schema(schema)
          .csv(path))
    return null_na_tokens(df)


def read_public_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered export whose headings are those of the public download, in any order.

    Headings are rewritten to column names (two that become equal are an error); columns that the
    raw table declares with another type than text are cast.  A missing path fails.  As fields may hold
    line breaks, each file is read by one task; large exports should land as many files.
    """
    text = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    df = normalize_column_names(text)
    kinds = {normalized_column_name(f.name): f.dataType for f in RAW_EVENTS.fields if f.dataType != T.StringType()}
    return null_na_tokens(df).withColumns({c: F.col(c).try_cast(t) for c, t in kinds.items() if c in df.columns})


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write headered CSV, replacing earlier output; fields are quoted where needed.

    Without ``single_file``, no file has more than ROWS_PER_FILE rows.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=0 if single_file else ROWS_PER_FILE).csv(path)


def write_sorted_csv(df: DataFrame, path: str, order: Sequence[Column]) -> None:
    """Write one headered CSV file in ``order`` (for small report tables)."""
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").options(
        **CSV_OPTIONS).csv(path)


def numbered(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Prefix a 1-based row number in ``order``.  The window has no partition key, so this is
    for report-sized tables only."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), "*")


def write_ranked_csv(report: DataFrame, path: str, order: Sequence[Column]) -> None:
    """Write the report as one CSV file whose first, unnamed column numbers rows from 1."""
    rows = numbered(report, order)
    names = [""] + [c for c in rows.columns if c != "row_number"]
    (rows.repartition(1).sortWithinPartitions("row_number").toDF(*names)
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def read_ranked_csv(spark: SparkSession, path: str, report_schema: T.StructType) -> DataFrame:
    """Read a ranked report file back, the unnamed first column as ``row_number``."""
    schema = T.StructType([T.StructField("row_number", T.IntegerType(), True),
                           *report_schema.fields])
    return (spark.read.options(**CSV_OPTIONS).option("enforceSchema", "true").schema(schema)
            .csv(path).orderBy("row_number"))


def read_ranked_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read a historical_baseline file back, with each row's place in it from 1 as ``position``."""
    counts = ("total_events", "risk_rank")
    rows = spark.read.options(**CSV_OPTIONS).csv(path)
    typed = [F.col(c) if c in PAIR else F.col(c).cast("long" if c in counts else "double").alias(c) for c in rows.columns]
    # the file is small and read by one task, in order
    return rows.coalesce(1).select((F.monotonically_increasing_id() + 1).cast("int").alias("position"), *typed)
