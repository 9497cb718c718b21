"""The meter queries and batch jobs.

Each public function takes ``(spark, data_dir, ...)``, reads the tables it needs
from ``data_dir`` (``<data_dir>/<table>.parquet``) with declared schemas and
returns a DataFrame. Jobs that write (publish, forecast appends, the keyed
store, quarantines) write under the session's shared checkpoint folder unless
given a target, and return what they wrote.
"""
