"""Built-in queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

See :mod:`kerbline.queries.dataset` for the input tables. Queries that run a job use a new lake in
the cluster's shared directory and return the job's persisted output.
"""
