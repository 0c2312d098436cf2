"""surgelens: ride-hailing surge-pricing analytics on Apache Spark.

The library lands dirty ride exports, profiles them, builds a typed and
cleaned ride fact table, and answers pricing questions on it: where and when
surge happens, how cancellations and revenue move with it, which riders are
at risk of leaving, and whether driver supply responds.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst plans it and the work runs on
the executors.  Sub-packages:

* ``sources``   - readers and writers for the raw, zone and supply tables.
* ``functions`` - reusable column expressions (guarded casts, surge bands,
  exact half-up rounding, wall-clock hours).
* ``operators`` - profiling, cleaning, analyses, dashboard measures,
  approximate and model-based operators.
* ``plans``     - end-to-end jobs that read a table folder and run operators.
* ``streaming`` - Structured Streaming versions of the landing, typing,
  quarantine and running-aggregate jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
