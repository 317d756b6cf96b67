"""faretrail: booking analytics for a passenger-transport service on Spark.

Raw booking records land as text, are cleaned and typed into a bookings table,
and feed route, driver, revenue, passenger, cancellation and operations reports.
Every report is a DataFrame transformation built from native Spark expressions,
so Catalyst prunes columns, pushes filters into the Parquet scan and runs the
aggregations with map-side partial combining.

Packages:
  functions   column expressions (cleaning rules, exact rounding, distributed ordering)
  sources     readers and writers (staging, CSV exports, change feed, JDBC, layout)
  operators   DataFrame -> DataFrame reports and transformations
  plans       runnable jobs over a folder of tables, and published views
  streaming   Structured Streaming jobs over the change feed
"""

__version__ = "0.1.0"
