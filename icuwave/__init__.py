"""icuwave: mortality-risk analytics over ICU bedside-monitor waveform archives, on Spark.

The library turns an archive of binary waveform records (header and data files per segment) into
per-sample heart-rate series, summarises them per patient over the whole stay and over the first
twelve cumulative hours, trains a random forest on known outcomes and publishes hourly risk scores.

Every step is a ``DataFrame -> DataFrame`` function with explicit schemas and thresholds as
parameters.  Jobs in :mod:`icuwave.plans` read the tables under a root folder and chain them.
"""

__all__ = ["session", "schemas"]
