"""starmart: build, check and query a retail sales star schema on Spark.

The package turns landed retail feeds (daily order files, daily customer change
files, quarterly product snapshots and the raw bytes of landed CSV files) into a
star schema with a type-2 product history, checks it, answers cube queries over
it and reconciles it against figures reported by a legacy OLAP cube.

Everything is expressed with the DataFrame API so that Catalyst plans the work:
scans prune columns and push filters into Parquet, aggregations combine map-side,
and joins are sized at run time by adaptive query execution.

Subpackages:

* ``functions`` - column expressions (strict date parsing, e-mail
  normalisation, margins, file line counts).
* ``sources`` - declared schemas and readers for the feeds and landed files.
* ``operators`` - DataFrame to DataFrame building blocks (latest record per
  key, enrichment, type-2 history, cube aggregation, checks).
* ``sinks`` - writers: CSV, versioned publishing, typed warehouse tables,
  clustered layouts.
* ``plans`` - the jobs and reports, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and monitoring
  jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
