"""marksman: Spark-native cleaning, star-schema modelling, data-quality checks and
exploratory statistics for student exam records.

Subpackages:

* ``functions`` - column-expression helpers (label normalisation, ordinal codes,
  score bands, Pearson correlation) that stay inside whole-stage code generation.
* ``sources`` - typed reads of delivered records and parsing of uploaded
  delimited files, with quarantine of rows that do not fit.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks for cleaning,
  dimensional modelling, validation, statistics and chart tables.
* ``plans`` - the three jobs (warehouse, exploration, course merge) composed
  from the operators, one function per report.
* ``streaming`` - Structured Streaming ingestion of arriving records.
"""

__version__ = "0.1.0"
