"""sluice: contract-driven ingestion of raw source extracts on Apache Spark.

The library cleans and validates raw text tables against declared contracts,
routes bad rows to quarantine with one report row per violation, wraps
accepted rows in lineage envelopes, captures changes incrementally (by
watermark, trigger audit table or write-ahead log), profiles tables,
synthesizes look-alike tables and scores their similarity, and rolls up
run telemetry.  Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster, in batch or in Structured Streaming.
"""

__version__ = "0.1.0"
