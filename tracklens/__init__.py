"""tracklens: user-behaviour analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   -- readers and writers: Parquet tables with declared schemas, text, CSV,
  JSON lines, JDBC databases and catalog tables.
* ``functions`` -- column expressions (geohash, haversine distance, UTC days, text checks)
  and SQL-callable functions.
* ``operators`` -- DataFrame-to-DataFrame building blocks: funnels, activity intervals,
  location enrichment, audience bitmaps and sketches, ranking, per-key state tables.
* ``plans``     -- complete jobs over a folder of tables, one function per report.
* ``streaming`` -- Structured Streaming jobs over file or Kafka sources.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
