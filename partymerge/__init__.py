"""Customer-record consolidation on Spark.

Regional systems deliver credit applications, customer links, snapshot load
audits, site reference data and monthly ratings as many separately owned
tables.  This package turns them into consolidated, query-ready tables with
plain DataFrame operators that Catalyst plans and Spark runs at any scale:

* ``functions``  -- column expressions (blank tests, code renames, id parsing,
  month arithmetic, region rules);
* ``sources``    -- reading tables (by catalog name or Parquet folder, tolerant
  multi-table reads) and publishing them;
* ``operators``  -- reusable DataFrame -> DataFrame steps (projection, filters,
  recodes, unions, calendars, newest-record selection, skew-safe row lags,
  in-place merges);
* ``plans``      -- the consolidation jobs and the reports built on them;
* ``streaming``  -- the same jobs kept current from streaming sources.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
