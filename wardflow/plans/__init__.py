"""Batch jobs and their DataFrame transformations.

Every job is called as ``job(spark, data_dir, warehouse=None)`` and returns a DataFrame.

* It reads its input tables from ``data_dir``. With ``data_dir=None`` it reads the output of upstream
  jobs from ``warehouse`` instead.
* It writes its output tables, if any, to ``warehouse``. If none is given, it uses a scratch warehouse
  that lasts for the lifetime of the Spark application.
"""
