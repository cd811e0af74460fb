"""Complete jobs over a folder of tables, one function per report.

Each job takes a ``SparkSession`` and the folder holding the tables (``app_log.parquet``,
``places.parquet``, ...) and returns a DataFrame.  DuckDB SQL that states the same result
sits beside many jobs as a ``*_SQL`` constant and is used by the tests.

* ``funnels``         -- ordered funnels, step timing and event paths
* ``geo_jobs``        -- geohash cells, the cell dictionary, cell and radius enrichment
* ``audience_jobs``   -- id bitmaps, set algebra on audiences, distinct-count sketches
* ``interval_jobs``   -- activity-interval merges, replays and seeding
* ``state_jobs``      -- per-device state tables, activity reports, leaderboards
* ``payroll_jobs``    -- grouped sums, argmax rows, top-N, means, catalog appends, ordering
* ``log_jobs``        -- de-duplication, validation, samples, partitioned storage
* ``user_jobs``       -- labels, casts, unions, database lookups, co-groups, exports, words
* ``similarity_jobs`` -- pairwise similarity through SQL and nearest neighbours
"""
