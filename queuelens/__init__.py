"""queuelens: score requests and analyse what happened to them, on Spark.

A request-scoring service queues feature records, a long-running Spark query
scores them and replies, and callers get a result or a timeout. This package
rebuilds that service's work as DataFrame and Structured Streaming jobs over
its logs:

* ``sources``   -- declared schemas and readers for the request, reply, run,
  model and label logs; sinks that deliver rows exactly once.
* ``functions`` -- column expressions shared by the jobs (code-point length,
  deadlines, latencies, UTC window alignment, JSON feature extraction).
* ``operators`` -- DataFrame -> DataFrame building blocks: scoring, request
  resolution, metrics and gauges, admission, retries, runs, models, checks.
* ``streaming`` -- the same logic as long-running streaming queries.
* ``plans``     -- named end-to-end jobs of ``(spark, data_dir)``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
