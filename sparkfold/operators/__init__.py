"""Reusable DataFrame operators: panel statistics, series analytics, ordering,
combinatorial generators, quadratic risk and Count-Min sketches."""
