"""Named queries over a directory of stored tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write
files accept an ``output_dir``, which defaults to a scratch directory on shared storage.
"""
