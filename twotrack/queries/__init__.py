"""Predefined reports over a folder of call tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Reports that can be expressed in plain SQL have an equivalent DuckDB query in an adjacent ``*_SQL`` constant. The
tests check that both return the same results.
"""
