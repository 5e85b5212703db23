"""DataFrame-to-DataFrame operators.

Row-level operators (cleaning, validation, envelopes, change images) are
single projections that work unchanged on streaming DataFrames.  Operators
that need order or aggregation (offsets, profiles, synthesis, similarity,
telemetry) are built from Spark's shuffles, windows and aggregates.
"""
