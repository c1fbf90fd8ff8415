"""sparkfold: Spark-native jobs for panel statistics, price series, message
routing, combinatorial enumeration and frequency sketches.

Every public function maps DataFrames (or table folders) to DataFrames; the
heavy lifting is left to Spark's optimizer and shuffle machinery.
"""

__version__ = "0.1.0"
