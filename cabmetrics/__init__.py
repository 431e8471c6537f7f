"""cabmetrics: trip-record ingestion, a replay-safe serving table and a metrics view, on Spark.

The package loads monthly trip files, enriches every trip with its pickup date, duration,
pickup hour and pickup and drop-off zones, keeps the result in a table partitioned by pickup
day where the newest load version of a trip wins, and answers declarative metrics queries
(totals, breakdowns, time series and leaderboards) with the DataFrame API.

Main entry points:

- :class:`cabmetrics.sources.landing.Landing`: landed monthly files, in either layout
- :func:`cabmetrics.sources.zones.zone_lookup`: the join-ready zone lookup
- :class:`cabmetrics.sources.table.ServingTable`: append, read (final or stored), compact
- :class:`cabmetrics.sources.ledger.Ledger`: months loaded so far
- :mod:`cabmetrics.plans.loads`: load a month, the next month, catch up, backfill, rebuild
- :func:`cabmetrics.plans.metrics.default_view`: the metrics view
- :mod:`cabmetrics.streaming`: stream ingestion and running counters
"""

__version__ = "0.1.0"
