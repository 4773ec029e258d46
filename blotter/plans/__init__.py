"""Complete batch jobs. Each takes ``(spark, data_dir)``, where ``data_dir``
holds the feed's tables as Parquet, and returns a DataFrame."""

from blotter.plans import analytics, codes, envelopes, ingest, serving

__all__ = ["analytics", "codes", "envelopes", "ingest", "serving"]
