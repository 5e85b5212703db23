"""Column expressions: cleaning, parsing, rendering and reproducible draws.

Everything here builds ``pyspark.sql.Column`` objects from built-in Spark
functions, so they run inside whole-stage code generation and work the same
on batch and streaming DataFrames.
"""
