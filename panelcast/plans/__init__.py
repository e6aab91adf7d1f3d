"""Batch jobs.

Every job takes a SparkSession and ``data_dir``, the input table directory, and returns a DataFrame.
Jobs that write also take ``workspace``, the directory for their stores and results. If it is
omitted, they write to a scratch directory that exists for the lifetime of the application.
"""
