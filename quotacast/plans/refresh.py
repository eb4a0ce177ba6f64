"""The dashboard refresh: all reports of one run as a nested snapshot row, its files, and reading them back.

The snapshot keeps the top 8 regions and the top 12 accounts in rank order, the alerts and the scenarios.
Each list is built from a bounded top-k, so the single snapshot row never grows with the data. The summary row,
the top regions and the top accounts are computed once and kept; every section is built from them.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from quotacast import params, schemas
from quotacast.functions.ranking import top
from quotacast.operators import forecast, risk
from quotacast.session import checkpoint_root
from quotacast.sources import store
from quotacast.sources.tables import Tables

SECTIONS = ("summary", "regions", "pipeline_risk", "alerts", "scenarios")


def _ranked_list(df: DataFrame, name: str) -> DataFrame:
    """One row holding ``df``'s rows as an array of structs in ``position`` order (empty array if none)."""
    fields = [F.col(c) for c in df.columns]
    packed = df.agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
    return packed.select(F.coalesce(F.col(name), F.array()).alias(name))


def _iso_dates(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name) if f.dataType.typeName() == "date" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _position_first(df: DataFrame) -> DataFrame:
    """Put ``position`` first, so sorting the collected structs sorts by rank."""
    return df.select("position", *[c for c in df.columns if c != "position"])


def report_snapshot(tables: Tables, title: str = params.SNAPSHOT_TITLE) -> DataFrame:
    """One row: title, summary struct, and the regions, pipeline_risk, alerts and scenarios lists."""
    checkpoint_root(tables.spark)
    summary = forecast.forecast_summary(tables.accounts, tables.bookings, tables.pipeline, tables.usage).checkpoint()
    regions = top(
        forecast.regional_forecast(tables.bookings, tables.pipeline).drop("position"),
        [F.desc("forecast_gap_usd"), F.desc("weighted_pipeline_usd"), F.asc("region_code")],
        params.SNAPSHOT_REGIONS,
    )
    unranked = risk.account_risk_unranked(tables.accounts, tables.pipeline, tables.usage)
    accounts = top(unranked, risk.risk_order(), max(params.SNAPSHOT_ACCOUNTS, params.ACCOUNT_ALERTS)).checkpoint()
    return _snapshot_of(title, summary, regions, accounts)


def _snapshot_of(title: str, summary: DataFrame, regions: DataFrame, accounts: DataFrame) -> DataFrame:
    """The snapshot row from the summary row and the first regions and accounts of their rankings."""
    # The alerts' top accounts are the first rows of the same ranking, so the risk is scored once.
    alerts = risk.alerts_from_ranked(summary, accounts)
    accounts = accounts.where(F.col("position") <= params.SNAPSHOT_ACCOUNTS)
    scenarios = forecast.forecast_scenarios(summary)
    return (
        summary.select(F.lit(title).alias("title"), F.struct(*summary.columns).alias("summary"))
        .crossJoin(_ranked_list(_position_first(regions), "regions"))
        .crossJoin(_ranked_list(_position_first(_iso_dates(accounts)), "pipeline_risk"))
        .crossJoin(_ranked_list(_position_first(alerts), "alerts"))
        .crossJoin(_ranked_list(_position_first(scenarios), "scenarios"))
    )


def executive_highlights(tables: Tables) -> DataFrame:
    """One row: the portfolio KPIs, the region with the largest gap and the riskiest account.

    A missing region or account leaves its columns NULL (left joins on a constant key, not cross joins).
    """
    summary = forecast.forecast_summary(tables.accounts, tables.bookings, tables.pipeline, tables.usage)
    region = top(
        forecast.regional_forecast(tables.bookings, tables.pipeline).drop("position"),
        [F.desc("forecast_gap_usd"), F.desc("weighted_pipeline_usd"), F.asc("region_code")],
        1,
    ).select(
        F.col("region_code").alias("top_region_code"),
        F.col("forecast_gap_usd").alias("top_region_gap_usd"),
        F.col("weighted_pipeline_usd").alias("top_region_pipeline_usd"),
    )
    account = top(
        risk.account_risk_unranked(tables.accounts, tables.pipeline, tables.usage), risk.risk_order(), 1
    ).select(
        F.col("account_id").alias("top_account_id"),
        F.col("account_name").alias("top_account_name"),
        F.col("risk_score").alias("top_risk_score"),
        F.col("recommended_action").alias("top_action"),
    )
    one = F.lit(1).alias("_one")
    return (
        summary.select("*", one)
        .join(region.select("*", one), "_one", "left")
        .join(account.select("*", one), "_one", "left")
        .drop("_one")
    )


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write the snapshot row as JSON, keeping NULL fields (one small file)."""
    snapshot.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_section(spark: SparkSession, path: str, schema: StructType, section: str) -> DataFrame:
    """Rows of one saved section: the summary as one row, a list section as one row per item."""
    if section not in SECTIONS:
        raise ValueError(f"unknown snapshot section: {section}")
    saved = spark.read.schema(schema).json(path)
    column = F.col(section)
    if isinstance(schema[section].dataType, ArrayType):
        return saved.select(F.inline(column))
    return saved.select(f"{section}.*")


def refresh(
    tables: Tables, base: str, title: str = params.SNAPSHOT_TITLE, dashboard_copy: str | None = None
) -> dict[str, str]:
    """The batch refresh: summary JSON, regional and risk CSVs, and the snapshot JSON, under ``base``.

    Summary, regional forecast and risk ranking are computed once; the snapshot is built from their first rows.
    ``dashboard_copy`` names a second folder that receives the same snapshot, for the dashboard to fetch.
    """
    checkpoint_root(tables.spark)
    summary = forecast.forecast_summary(tables.accounts, tables.bookings, tables.pipeline, tables.usage).checkpoint()
    regional = forecast.regional_forecast(tables.bookings, tables.pipeline).checkpoint()
    ranked = risk.account_risk(tables.accounts, tables.pipeline, tables.usage).checkpoint()
    paths = {
        "summary": os.path.join(base, "forecast_summary"),
        "regional_forecast": os.path.join(base, "regional_forecast"),
        "pipeline_risk": os.path.join(base, "pipeline_risk"),
        "snapshot": os.path.join(base, "dashboard_snapshot"),
    }
    summary.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(paths["summary"])
    store.write_csv(regional.orderBy("position"), paths["regional_forecast"])
    store.write_csv(ranked.orderBy("position"), paths["pipeline_risk"])
    first_regions = regional.where(F.col("position") <= params.SNAPSHOT_REGIONS)
    first_accounts = ranked.where(F.col("position") <= max(params.SNAPSHOT_ACCOUNTS, params.ACCOUNT_ALERTS))
    write_snapshot(_snapshot_of(title, summary, first_regions, first_accounts), paths["snapshot"])
    if dashboard_copy:
        saved = tables.spark.read.schema(schemas.SNAPSHOT).json(paths["snapshot"])
        write_snapshot(saved, dashboard_copy)
        paths["dashboard_copy"] = dashboard_copy
    return paths


def snapshot_section(tables: Tables, base: str, section: str = "pipeline_risk") -> DataFrame:
    """Serve one section of the dashboard snapshot saved under ``base``. A snapshot is built only when none is
    saved there; the source tables are not read otherwise."""
    path = os.path.join(base, "dashboard_snapshot")
    try:
        return read_section(tables.spark, path, schemas.SNAPSHOT, section)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    write_snapshot(report_snapshot(tables), path)
    return read_section(tables.spark, path, schemas.SNAPSHOT, section)


def planning_refresh(tables: Tables, base: str) -> DataFrame:
    """Run the refresh under ``base``, in place of its previous outputs, and read each output back: its name,
    its records and the sum of their weighted pipeline."""
    paths = refresh(tables, base)
    spark = tables.spark
    regional = forecast.regional_forecast(tables.bookings, tables.pipeline).schema
    ranked = [*risk.account_risk_unranked(tables.accounts, tables.pipeline, tables.usage).schema, StructField("position", IntegerType())]
    outputs = {
        "forecast_summary": spark.read.schema(schemas.SNAPSHOT["summary"].dataType).json(paths["summary"]),
        "regional_forecast": store.read_csv(spark, paths["regional_forecast"], regional),
        "pipeline_risk": store.read_csv(spark, paths["pipeline_risk"], StructType(ranked)),
        "dashboard_snapshot": spark.read.schema(schemas.SNAPSHOT).json(paths["snapshot"]).select("summary.*"),
    }
    totals = [
        written.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("weighted_pipeline_usd"), F.lit(0.0)).alias("weighted_pipeline_usd"))
        .select(F.lit(name).alias("output_name"), "rows", "weighted_pipeline_usd")
        for name, written in outputs.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def risk_csv_readback(tables: Tables, base: str) -> DataFrame:
    """Write the account risk report as CSV and read it back with the report's own schema."""
    ranked = risk.account_risk(tables.accounts, tables.pipeline, tables.usage)
    path = os.path.join(base, "pipeline_risk_csv")
    store.write_csv(ranked, path)
    return store.read_csv(tables.spark, path, ranked.schema)


EXECUTIVE_HIGHLIGHTS_SQL = f"""
WITH s AS ({forecast.FORECAST_SUMMARY_SQL}),
     g AS (SELECT region_code AS top_region_code, forecast_gap_usd AS top_region_gap_usd,
                  weighted_pipeline_usd AS top_region_pipeline_usd
           FROM ({forecast.REGIONAL_FORECAST_SQL}) WHERE position = 1),
     a AS (SELECT account_id AS top_account_id, account_name AS top_account_name, risk_score AS top_risk_score,
                  recommended_action AS top_action
           FROM ({risk.ACCOUNT_RISK_SQL}) WHERE position = 1)
SELECT * FROM s LEFT JOIN g ON true LEFT JOIN a ON true
"""

RISK_CSV_READBACK_SQL = risk.ACCOUNT_RISK_SQL
