"""End-to-end jobs: each reads a folder of tables and runs operators.

Every job has the signature ``job(spark, tables_dir)`` and returns a lazy
DataFrame; nothing is collected to the driver.  Where a job's result can be
stated in SQL, the module beside it holds that SQL as a constant (DuckDB
dialect, over views named after the tables) so that tests can compare the
two engines.
"""
