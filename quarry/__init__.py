"""quarry: Spark jobs for loading, replicating and analysing tables.

The package is organised by role:

* ``sources``   readers and writers (Parquet, catalog tables, JDBC, text, JSON lines, HTTP)
* ``functions`` column expressions (JSON payload parsing, formatting, exact money sums)
* ``operators`` DataFrame -> DataFrame building blocks (joins, aggregates, windows)
* ``plans``     end-to-end jobs that read tables from a folder and compose operators
* ``streaming`` Structured Streaming forms of the incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
