"""Batch jobs. Each takes a SparkSession and a source directory and returns its main result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory in the shared workspace.
"""
