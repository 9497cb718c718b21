"""meterflow: electricity-meter data jobs on Apache Spark.

The package turns landed JSON meter snapshots into keyed messages, keeps a
keyed minute table from the message topic, rolls minute readings up to hours,
reports on hourly load history and forecasts every meter's next day with
Holt-Winters models, all as DataFrame and Structured Streaming code.

Layout:

* ``sources``   - table readers with declared schemas, landed-file and topic
                  sources, JDBC and topic sinks.
* ``functions`` - column expressions shared by the jobs (number checks, message
                  decoding, calendar rules, voltage rounding, time text).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - the queries and batch jobs, each a function of
                  ``(spark, data_dir, ...)`` returning a DataFrame.
* ``streaming`` - the Structured Streaming jobs.
"""

__version__ = "0.1.0"
