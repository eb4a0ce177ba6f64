"""Revenue-operations analytics as Spark DataFrame jobs.

The package turns a small revenue warehouse (regions, accounts, bookings, pipeline snapshots and product usage)
and two feeds of event envelopes into quarter forecasts, risk scores, alerts, scenarios, warehouse views, data
quality reports and normalized event rows. Every operator is a function from DataFrames to a DataFrame built
from Spark's own expressions, so Catalyst plans it and the work scales out with the cluster.

Layout:

- ``schemas``, ``params``: declared table types and the business constants.
- ``functions``: column helpers (rounding, text stripping, money text, ranking).
- ``sources``: reading the tables with explicit schemas; CSV, JSON and table sinks.
- ``operators``: the reports and checks, one module per subject.
- ``plans``: multi-output jobs (the dashboard snapshot refresh) and SQL views.
- ``streaming``: Structured Streaming versions of the event handlers.
- ``jobs``: one entry point per report taking ``(spark, root)``, where ``root`` holds the tables.
"""

__all__ = ["jobs"]
