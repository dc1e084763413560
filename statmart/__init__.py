"""statmart: turn untidy statistical extracts into a validated star-schema warehouse on Spark.

The library reads a landing zone of raw download tables (a fetch log plus the text lines and
cells of every downloaded file), stages them into typed tables, builds seven dimensions and
three facts, validates them per country, loads the countries that pass, and answers the
reports the warehouse exists for.

Layout:

- ``statmart.functions``: column expressions (cleaning, parsing, code normalisation).
- ``statmart.sources``: the landing zone and the download log (current files, outcomes).
- ``statmart.operators``: reusable DataFrame operators (imputation, de-duplication, checks).
- ``statmart.plans``: the staging, warehouse and report plans, composed from the above.
- ``statmart.sinks``: writers for raw CSV files, warehouse tables and JDBC export.
- ``statmart.streaming``: Structured Streaming versions of staging, upserts and monitoring.
- ``statmart.jobs``: one entry point per job, taking ``(spark, landing_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming", "jobs"]
