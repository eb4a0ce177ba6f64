"""Business constants of the forecast, risk, alert and signal rules.

Every operator takes these as keyword defaults, so a planning team can change a weight or a threshold without
touching the job code.
"""

from __future__ import annotations

# Share of weighted pipeline expected to convert within the quarter.
PIPELINE_CONVERSION = 0.08

# Renewal risk: a contract is at risk when satisfaction is below 76, tickets reach 12,
# or the renewal date is at most 120 days after the usage date.
SATISFACTION_BELOW = 76
TICKETS_AT_LEAST = 12
RENEWAL_WINDOW_DAYS = 120

# Risk score weights: (1 - commit probability), high-slippage rows, relative tickets, dissatisfaction.
RISK_WEIGHT_PROBABILITY = 40
RISK_WEIGHT_HIGH_FLAG = 12
RISK_WEIGHT_TICKETS = 18
RISK_WEIGHT_SATISFACTION = 30

# Score tiers and the recommended action of each tier, highest first.
ESCALATE_AT = 62
RECOVER_AT = 44
ACTION_ESCALATE = "Escalate commercial review and tighten close plan"
ACTION_RECOVER = "Run renewal recovery plan and inspect stage slippage"
ACTION_MONITOR = "Monitor account momentum and update scenario assumptions"

# Alerts: the portfolio alert is high above this gap; account alerts cover the top five.
GAP_HIGH_ABOVE = 400000
ACCOUNT_ALERTS = 5
PORTFOLIO_ACTION = "Review conversion assumptions, renewal slippage, and regional recovery plans."

# What-if scenarios: name, pipeline conversion lift a, renewal recovery share b, note.
SCENARIOS = (
    (
        "baseline_plus_conversion",
        0.03,
        0.0,
        "Assumes a modest lift in conversion quality across late-stage pipeline.",
    ),
    (
        "renewal_recovery",
        0.0,
        0.08,
        "Assumes partial recovery of at-risk renewals through intervention plans.",
    ),
    (
        "combined_play",
        0.03,
        0.08,
        "Combines improved conversion execution with renewal recovery activity.",
    ),
)

# Dashboard snapshot: title and how many ranked rows each section keeps.
SNAPSHOT_TITLE = "Quarter forecast dashboard"
SNAPSHOT_REGIONS = 8
SNAPSHOT_ACCOUNTS = 12

# Risk queue limits: default, and the clamp range a caller may ask for.
QUEUE_DEFAULT = 10
QUEUE_MIN = 1
QUEUE_MAX = 50

# Standard planning regions: code, name, planning group.
REGION_SEED = (
    ("NA", "North America", "AMER"),
    ("EU", "Europe", "EMEA"),
    ("AP", "Asia Pacific", "APAC"),
    ("LA", "Latin America", "LATAM"),
    ("ME", "Middle East", "EMEA"),
    ("AF", "Africa", "EMEA"),
)

# Signal ingest: accepted event types and the table each one lands in.
SIGNAL_TARGETS = (
    ("booking", "fact_daily_bookings"),
    ("usage", "fact_product_usage"),
)

# Alert router: the notification channel and the defaults for missing fields.
ALERT_CHANNEL = "commercial-forecast-alerts"
ALERT_DEFAULT_SEVERITY = "medium"
ALERT_DEFAULT_ACCOUNT = "unknown"
ALERT_DEFAULT_MESSAGE = ""

# Risk-adjusted coverage: share of weighted pipeline counted per slippage rating (compared in lower case
# without surrounding blanks); any other rating counts as medium.
SLIPPAGE_KEEP = (("low", 1.0), ("medium", 0.75), ("high", 0.5))
SLIPPAGE_KEEP_OTHER = 0.75

# Late signals: an accepted event older than this many days at delivery is late.
LATE_SIGNAL_DAYS = 7
