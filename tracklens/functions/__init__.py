"""Column expressions (text checks, UTC days, geohash cells, distances) and SQL-callable
functions."""
