"""Datasets and jobs, organized by subject area.

Each module has two layers. Transformations take DataFrames and return DataFrames.
Job entry points take `(spark, data_dir)`, read the Parquet tables in that directory and return
the dataset. Those that also write data take an `output` directory, which defaults to a new
directory under `spark.checkpoint.dir`.
"""
