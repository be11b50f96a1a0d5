"""Reusable DataFrame operators: joins, keyed aggregates, set operations, folds, ordering,
sampling, physical layout and profiling."""
