"""Incident analytics on Spark.

Turns a table of dated, geolocated incident reports and a table of zone
polygons into map, chart and summary data: counts per zone and category,
gap-free monthly and weekly series with long-run averages, time-of-day
shares, year-over-year change flags and bilingual JSON payloads.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in functions, so Catalyst prunes columns, pushes filters into the
Parquet scan and keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
