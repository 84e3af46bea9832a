"""Named queries and jobs over a folder of stored tables.

Every public function here takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns a
DataFrame. Jobs that write put their tables in a fresh folder under the
session's checkpoint folder and return what they wrote, read back.

Where plain SQL can state a query's result, the module holds it as a
``*_SQL`` constant over views named like the tables; the tests run it on
DuckDB and compare.
"""
