"""Batch jobs. Each takes a SparkSession and the input table directory (or an ``Inputs``), and returns a DataFrame.

Jobs that write tables, or can start from previously written ones, also take the season's ``output`` directory. It
defaults to a new directory under ``spark.checkpoint.dir``, which is useful for trial runs.
"""
