"""Catalog tables, views and database tables for the SQL reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.session import run_folder

# Report views over the catalog tables.  Readers that want an order repeat it when reading.
VIEW_SQL = {
    "state_risk_summary": """
        SELECT state, SUM(historical_vulnerability_index) AS total_state_risk
        FROM vulnerability_scores
        GROUP BY state""",
    "top_state_hazard": """
        SELECT state, disaster_type, historical_vulnerability_index, hazard_rank
        FROM (
            SELECT state, disaster_type, historical_vulnerability_index,
                   CAST(RANK() OVER (PARTITION BY state
                                     ORDER BY historical_vulnerability_index DESC NULLS LAST)
                        AS BIGINT) AS hazard_rank
            FROM vulnerability_scores) ranked
        WHERE hazard_rank = 1""",
    "state_budget_summary": """
        SELECT state, SUM(recommended_budget) AS total_required_budget,
               AVG(composite_prob) AS avg_occurrence_probability
        FROM dynamic_budget
        GROUP BY state""",
    "high_priority_risks": """
        SELECT * FROM dynamic_budget
        WHERE risk_tier IN ('High', 'Critical')""",
}


def catalog_name(spark: SparkSession, name: str) -> str:
    """``name`` qualified with the current catalog and database, so that it means the catalog
    table even when a session view of the same name shadows it."""
    parts = (spark.catalog.currentCatalog(), spark.catalog.currentDatabase(), name)
    return ".".join(f"`{p}`" for p in parts)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Save as a catalog table, replacing an earlier one, and return the table as read back.

    When an earlier session left files at the managed location of a table this catalog does
    not know, the table is created over a new folder instead of failing.
    """
    spark = df.sparkSession
    qualified = catalog_name(spark, name)
    try:
        df.write.mode("overwrite").saveAsTable(qualified)
    except Exception as error:
        if "LOCATION_ALREADY_EXISTS" not in str(error):
            raise
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        (df.write.mode("overwrite").option("path", run_folder(spark, "tables", name))
         .saveAsTable(qualified))
    return spark.table(qualified)


def register_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Save each table in the catalog and report the row count read back from it."""
    out = None
    for name, df in tables.items():
        saved = save_table(df, name)
        counted = saved.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def create_view(spark: SparkSession, name: str, sql: str | None = None) -> DataFrame:
    """Create or replace a catalog view over catalog tables."""
    body = sql if sql is not None else VIEW_SQL[name]
    qualified = catalog_name(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {body}")
    return spark.table(qualified)


def publish_table(df: DataFrame, table: str, url: str | None = None,
                  properties: Mapping[str, str] | None = None) -> DataFrame:
    """Drop and recreate ``table`` with the rows of ``df`` and return it as read back.

    With a JDBC ``url`` the table lives in that database (Spark's JDBC writer drops and recreates
    it on overwrite); without one it is a catalog table.
    """
    spark = df.sparkSession
    if url is None:
        spark.sql(f"DROP TABLE IF EXISTS {catalog_name(spark, table)}")
        return save_table(df, table)
    props = dict(properties or {})
    df.write.jdbc(url, table, mode="overwrite", properties=props)
    return spark.read.jdbc(url, table, properties=props)
