"""Declared types of the warehouse tables and the event envelopes.

Tables are always read with these schemas; nothing is inferred, so a text code such as ``NA`` stays text and
money keeps its exact decimal type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(14, 2)
RATIO = DecimalType(6, 3)
SCORE = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REGIONS = _schema(
    ("region_id", LongType()),
    ("region_code", StringType()),
    ("region_name", StringType()),
    ("planning_group", StringType()),
)

ACCOUNTS = _schema(
    ("account_id", StringType()),
    ("account_name", StringType()),
    ("region_code", StringType()),
    ("segment", StringType()),
    ("product_family", StringType()),
    ("contract_value_usd", MONEY),
    ("renewal_date", DateType()),
)

BOOKINGS = _schema(
    ("booking_date", DateType()),
    ("region_code", StringType()),
    ("account_id", StringType()),
    ("product_family", StringType()),
    ("booking_amount_usd", MONEY),
    ("target_amount_usd", MONEY),
    ("discount_pct", RATIO),
    ("channel", StringType()),
)

PIPELINE = _schema(
    ("snapshot_date", DateType()),
    ("opportunity_id", StringType()),
    ("account_id", StringType()),
    ("region_code", StringType()),
    ("stage_name", StringType()),
    ("weighted_pipeline_usd", MONEY),
    ("commit_probability", RATIO),
    ("expected_close_date", DateType()),
    ("slippage_risk", StringType()),
)

USAGE = _schema(
    ("usage_date", DateType()),
    ("account_id", StringType()),
    ("active_users", IntegerType()),
    ("weekly_sessions", IntegerType()),
    ("support_tickets", IntegerType()),
    ("satisfaction_score", SCORE),
)

SIGNAL_RECORD = _schema(
    ("event_type", StringType()),
    ("account_id", StringType()),
    ("event_date", StringType()),
    ("value", StringType()),
)

SIGNAL_BATCHES = _schema(
    ("batch_id", LongType()),
    ("received_at", TimestampType()),
    ("source", StringType()),
    ("records", ArrayType(SIGNAL_RECORD, True)),
)

ALERT = _schema(
    ("severity", StringType()),
    ("account_id", StringType()),
    ("message", StringType()),
)

ALERT_BATCHES = _schema(
    ("batch_id", LongType()),
    ("received_at", TimestampType()),
    ("alerts", ArrayType(ALERT, True)),
)

# Table name -> (schema, date column the stored table is partitioned by, declared key).
TABLES: dict[str, tuple[StructType, str | None, tuple[str, ...]]] = {
    "regions": (REGIONS, None, ("region_id",)),
    "accounts": (ACCOUNTS, None, ("account_id",)),
    "bookings": (BOOKINGS, "booking_date", ("booking_date", "account_id", "product_family")),
    "pipeline_snapshots": (PIPELINE, "snapshot_date", ("snapshot_date", "opportunity_id")),
    "product_usage": (USAGE, "usage_date", ("usage_date", "account_id")),
    "signal_batches": (SIGNAL_BATCHES, None, ("batch_id",)),
    "alert_batches": (ALERT_BATCHES, None, ("batch_id",)),
}

WAREHOUSE_TABLES = ("regions", "accounts", "bookings", "pipeline_snapshots", "product_usage")
FACT_TABLES = ("bookings", "pipeline_snapshots", "product_usage")


def _named(kind: DataType, *names: str) -> list[tuple[str, DataType]]:
    return [(name, kind) for name in names]


# The saved dashboard snapshot: one record with the summary and four lists in rank order. Dates are ISO text.
SNAPSHOT = _schema(
    ("title", StringType()),
    ("summary", _schema(
        ("accounts_in_scope", LongType()),
        *_named(DoubleType(), "current_quarter_bookings_usd", "quarterly_target_usd", "attainment_pct",
                "weighted_pipeline_usd", "projected_renewal_risk_usd", "forecast_gap_usd"),
    )),
    ("regions", ArrayType(_schema(
        ("position", IntegerType()),
        ("region_code", StringType()),
        *_named(DoubleType(), "bookings_usd", "target_usd", "weighted_pipeline_usd", "attainment_pct",
                "projected_attainment_pct", "forecast_gap_usd"),
    ))),
    ("pipeline_risk", ArrayType(_schema(
        ("position", IntegerType()),
        *_named(StringType(), "account_id", "region_code", "account_name", "segment", "product_family"),
        ("contract_value_usd", DoubleType()),
        ("renewal_date", StringType()),
        *_named(DoubleType(), "weighted_pipeline_usd", "avg_commit_probability"),
        ("high_risk_flags", LongType()),
        *_named(DoubleType(), "active_users", "support_tickets", "satisfaction_score", "risk_score"),
        ("recommended_action", StringType()),
    ))),
    ("alerts", ArrayType(_schema(
        ("position", IntegerType()),
        *_named(StringType(), "severity", "account_id", "region_code", "message", "recommended_action"),
    ))),
    ("scenarios", ArrayType(_schema(
        ("position", IntegerType()),
        ("scenario_name", StringType()),
        *_named(DoubleType(), "revenue_uplift_usd", "attainment_pct"),
        ("notes", ArrayType(StringType())),
    ))),
)
