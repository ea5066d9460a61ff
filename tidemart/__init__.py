"""tidemart: an e-commerce ELT engine written as Spark DataFrame jobs.

Raw order, customer, product and payment rows are loaded into a raw layer that
is partitioned by execution date, cleaned and deduplicated into staged tables,
and aggregated into daily revenue, top product and customer lifetime value
marts, with quality checks and dashboard reports on top.

Subpackages:

* ``functions``  - column expressions (id and date parsing, money text).
* ``operators``  - DataFrame -> DataFrame transformations (staging, marts,
  reports, checks, audits, analytics, estimates, models).
* ``sources``    - reading and writing: table layers, landed CSV files, CSV,
  JSON and JDBC sinks.
* ``streaming``  - Structured Streaming jobs (file ingest, live marts).
* ``plans``      - runnable jobs of ``(spark, data_dir)`` that read the raw
  tables from a folder and return a result DataFrame.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value, so Python tasks need no installed copy of it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
