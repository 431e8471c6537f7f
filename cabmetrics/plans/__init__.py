"""Composed jobs: the metrics view, dashboard and audit queries, loads and reports.

Job functions named after what they compute take ``(spark, root)``, where ``root`` is a
folder holding the tables as Parquet (``trip_records``, ``trip_records_recent``,
``taxi_zones``, ``stored_trips``, ``load_ledger``), and return a lazy DataFrame.
"""
