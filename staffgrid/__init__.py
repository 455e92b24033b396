"""staffgrid: multi-tenant workforce data jobs on Apache Spark.

The package turns the tables of a workforce portal (employees, their offices,
rules, leave, logins and change log, plus raw change requests) into reports,
data-quality findings and batch change results. Every job is a DataFrame plan:
Catalyst prunes columns, pushes filters into the Parquet scan and picks the
join strategy; no row data passes through the Spark driver.

Layout:

* ``sources``   - reading tables and raw requests, JDBC, JSON export
* ``functions`` - column expressions (names, dates, codes, field rules)
* ``operators`` - reusable relational building blocks (dedup, latest row,
  ordered lists, graph walks over reporting lines, table updates)
* ``plans``     - the jobs themselves: reports, analytics, quality checks,
  request validation and batch change application
* ``streaming`` - Structured Streaming versions of ingest and state jobs
* ``jobs``      - one entry point per job taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
