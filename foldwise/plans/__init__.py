"""Batch jobs. Each takes `(spark, data_dir)`, reads the tables in that directory and returns a DataFrame.

Jobs that write output also take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. For jobs that can be expressed in plain SQL, `sql/` contains the equivalent query.
"""
