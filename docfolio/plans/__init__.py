"""Batch jobs.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` is the directory of a document
database. Jobs that write data also take ``target``, a warehouse directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module defines the expected results of the matching job module in DuckDB SQL.
"""
