"""castlake: Spark jobs for a live-video audience warehouse.

The package turns raw playback logs, on-screen comments, virtual gifts,
payment orders and the hourly live-app fact into date-partitioned fact
tables, and derives engagement, first-seen users with their profiles,
stream name dimensions and page-flow reports from them.

Layout:

* ``sources``   readers for the raw tables, log folders and JDBC tables
* ``sinks``     partitioned writers, report writers, batched exports
* ``functions`` column expressions and code tables
* ``operators`` reusable DataFrame operators (ranking with a tail bucket,
  batching, reject splitting, load audits, sketches)
* ``plans``     the user-level jobs, each a DataFrame-to-DataFrame
  function plus a ``(spark, root)`` entry that reads the raw tables
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
