"""clickwell: retail clickstream analytics on Apache Spark.

The package turns three raw inputs of a shop's clickstream -- category tree
files, item-property change files and a stream of shopper event records --
into a cleaned catalog, a clean event table and the reports built on them
(conversion funnels, leaderboards, traffic windows and many behavioural
analyses).  Every job is a plain ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst plans and Tungsten executes it; the
streaming jobs use Structured Streaming with checkpoints.

Subpackages:

* ``functions`` -- column expressions (payload parsing, strict integer casts,
  funnel stages, rounding).
* ``operators`` -- reusable relational building blocks (quality rules,
  deduplication, latest-per-key, distributed ordered scans, as-of lookup,
  sessions, graph closure, sketches).
* ``sources`` -- readers and writers: raw tables, incremental file and record
  streams, table sinks, the workspace layout.
* ``plans`` -- the batch jobs and reports.
* ``streaming`` -- the always-on and run-until-caught-up streaming jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
