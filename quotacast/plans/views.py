"""The warehouse as SQL: the tables and views registered in the session, so analysts can use ``spark.sql``.

The tables keep their warehouse names (``dim_region``, ``dim_account``, ``fact_daily_bookings``,
``fact_pipeline_snapshot``, ``fact_product_usage``). ``vw_regional_forecast`` and ``vw_pipeline_risk`` are
logical views over the library's reports; ``mv_exec_kpis`` is the weighted KPI row, computed without the one-to-many fan-out
and materialized with an atomic version swap.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotacast.operators import warehouse
from quotacast.sources import store
from quotacast.sources.tables import Tables

WAREHOUSE_NAMES = {
    "regions": "dim_region",
    "accounts": "dim_account",
    "bookings": "fact_daily_bookings",
    "pipeline_snapshots": "fact_pipeline_snapshot",
    "product_usage": "fact_product_usage",
}


def register_views(tables: Tables) -> SparkSession:
    """Register the five tables and the two logical views under their warehouse names; returns the session."""
    for name, view in WAREHOUSE_NAMES.items():
        tables.get(name).createOrReplaceTempView(view)
    warehouse.regional_quarterly(tables.bookings).createOrReplaceTempView("vw_regional_forecast")
    warehouse.account_opportunity_history(tables.pipeline).createOrReplaceTempView("vw_pipeline_risk")
    return tables.spark


def newest_quarters_first(spark: SparkSession) -> DataFrame:
    """First sample question: how has each region done against its target, newest quarter first?"""
    return spark.table("vw_regional_forecast").orderBy(F.desc("quarter_start"), "region_code")


def riskiest_accounts(spark: SparkSession, k: int = 25) -> DataFrame:
    """Second sample question: which accounts have the largest pipeline that has always been at high risk?"""
    risky = spark.table("vw_pipeline_risk").where(F.col("slippage_risk") == "high")
    return risky.orderBy(F.desc("weighted_pipeline_usd"), "account_id", "region_code").limit(k)


def warehouse_views(tables: Tables, base: str) -> DataFrame:
    """Make both views and the stored KPI table queryable by name and answer the sample questions through them;
    one row per name with the number of rows it returns."""
    spark = register_views(tables)
    materialize_exec_kpis(tables, base)
    answers = {name: spark.table(name) for name in ("vw_regional_forecast", "vw_pipeline_risk", "mv_exec_kpis")}
    answers |= {"quarterly_performance": newest_quarters_first(spark), "high_slippage_accounts": riskiest_accounts(spark)}
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows") for name, df in answers.items()]
    return reduce(DataFrame.unionByName, counts)


def materialize_exec_kpis(
    tables: Tables, base: str, table: str = "mv_exec_kpis", as_of: dt.date | str | None = None
) -> DataFrame:
    """Refresh the materialized KPI table ``table`` from the current tables (old or new, never a mix)."""
    kpis = warehouse.exec_kpis(tables.accounts, tables.usage, tables.pipeline, as_of)
    return store.replace_table(tables.spark, kpis, table, base)
