"""feedstats: post analytics and JVM-profile analytics as Spark DataFrame jobs.

Modules:

- ``sources``: readers and writers for post archives, raw feed lines, search pages,
  folded stack files and metric tables.
- ``functions``: column expressions (tokenizer, time slices, trace names, tags).
- ``operators``: DataFrame -> DataFrame steps (filters, reports, selection, metrics,
  stack samples, folded traces, frame tables, estimates).
- ``plans``: multi-step jobs that combine operators and write their results.
- ``streaming``: Structured Streaming versions of the capture and profiling jobs.
- ``jobs``: one entry point per job, taking ``(spark, tables_dir)``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
