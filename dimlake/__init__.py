"""dimlake: dimensional-lake building blocks on Spark.

Turns raw listening logs, song records, bike trips and station lists into
checked, query-ready tables, and answers the usage questions asked of them.

Layout:

* ``sources``   – readers and writers: JSON/CSV/Parquet scans, landed-line
  parsing, period-scoped reads, file manifests, table sinks.
* ``functions`` – column expressions: UTC calendar parts, play keys, regions,
  orderings.
* ``operators`` – reusable DataFrame operators: joins that spread
  NULL keys, top-k per group, keyed picks, loads and data-quality checks.
* ``plans``     – the jobs and reports composed from them: star schema,
  listening analytics, bike-share reports, warehouse and lake loads.
* ``streaming`` – the incremental songplays refresh.
* ``llm``       – preparing text corpora for language-model training.

Every transformation is a lazy ``DataFrame -> DataFrame`` function; jobs that
write take their paths as arguments.
"""

__version__ = "0.1.0"
