"""Report and check jobs.

Each report has two layers: a function from input DataFrames and parameters to
the result DataFrame, and a ``*_job(spark, data_dir, ...)`` function that reads
the warehouse tables from ``data_dir`` and runs it with its default parameters.
"""
