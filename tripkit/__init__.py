"""tripkit: batch analytics for taxi trips, movie ratings and menu reviews on Apache Spark.

The package is organised by role:

* ``sources``   - fixed table schemas, readers and writers, SQL over named views, row export.
* ``functions`` - column expressions: calendar parts, code labels, text tokens, line parsers.
* ``operators`` - reusable DataFrame operators: keyed aggregates, set operations, joins,
  folds, sampling, physical layout and profiling.
* ``plans``     - the domain jobs and reports built from those pieces (trips, ratings,
  reviews, the fare model) together with entry points that take ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and running reports.
"""

__version__ = "0.1.0"
