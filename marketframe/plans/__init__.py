"""Job definitions. Each job is a function `(spark, data_dir, settings)` that returns its result.

A job reads the landed tables in `data_dir`, chains operators and writes any outputs.
Job-specific options are keyword arguments.
"""
