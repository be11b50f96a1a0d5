"""Domain jobs and reports: trips, fare model, ratings and reviews.

Each ``*_queries`` module holds entry points of the form ``fn(spark, base_dir)`` that read
the named tables under ``base_dir`` and return the report as a DataFrame.
"""
