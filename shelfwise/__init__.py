"""shelfwise: lending analytics on Apache Spark.

Books, members, staff, branches, loans and returns are plain DataFrames. Every
job in this package is a composition of DataFrame operations, so Catalyst
prunes columns, pushes filters into the Parquet scans and picks join
strategies, and the work runs on executors, never on the driver.

Subpackages:

* ``sources``   - reading the lending tables and the waiting CSV extracts,
                  and writing tables (one at a time or several together).
* ``functions`` - column-level helpers: dates, text normalisation, exact
                  quantiles and bucketed prefix scans over ordered logs.
* ``operators`` - reusable table operations: loan views, integrity checks,
                  row changes, referential actions, lending rules, graph
                  components, approximate statistics and learned models.
* ``plans``     - the named reports and jobs, each a function of tables.
* ``streaming`` - the lending rules and desk counters as Structured
                  Streaming jobs.
"""

__version__ = "0.1.0"

__all__ = ["__version__", "contracts", "session"]
