"""keelson: Spark-native data quality, drift, model evaluation and demand analytics.

Every operator takes and returns :class:`pyspark.sql.DataFrame` objects and is
expressed with the DataFrame API, MLlib or Structured Streaming so that Catalyst
plans the work and the cluster executes it.

Sub-packages:

* ``sources``   - table, file, corpus and request readers and writers
* ``functions`` - reusable column expressions (hash draws, tokens, durations)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - end-to-end jobs that bind operators to a folder of tables
* ``streaming`` - Structured Streaming forms of the time-window jobs
"""

__version__ = "0.1.0"
