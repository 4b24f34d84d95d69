"""panelcast: demand forecasting over keyed monthly panels on Spark.

The package turns raw monthly feeds (registrations, search popularity,
comment counts) into a clean panel, builds calendar, holiday, lag,
rolling and year-over-year features, backtests and recursively forecasts
with MLlib boosted trees, and ensembles the resulting forecasts.

Layout:

* ``sources``   - declared schemas, validated ingestion, quarantine, sinks,
                  batch upserts into stored tables.
* ``functions`` - column expressions (calendar, holiday, code parts, counts).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - end-to-end jobs that take a Spark session and a folder of
                  input tables.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
