"""The three jobs, composed from the operators.

Every public function named like a report takes ``(spark, tables_dir)``, where
``tables_dir`` holds the input tables as ``<name>.parquet``, and returns a lazy
DataFrame.
"""
