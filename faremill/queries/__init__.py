"""Named queries: functions of ``(spark, data_dir)`` that run a job on a directory of tables.

See `faremill.sources.data_folder` for the tables. Queries write their output to a new path
under the shared checkpoint directory. Where a result can be expressed in plain SQL, ``sql/``
contains the equivalent DuckDB statement, and the tests compare the two.
"""
