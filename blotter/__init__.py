"""blotter: batch and streaming analytics for police incident feeds on Spark.

The package turns raw incident exports and incident topics into validated,
enriched incidents, counts them per offence category and district over
event-time windows and calendar months, raises district alerts when the share
of index offences passes a threshold, and keeps serving tables up to date.

Layout:

* ``functions``  column expressions (text cleaning, time parsing, envelopes)
* ``sources``    readers for tables, CSV exports, code files and topics
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      complete batch jobs, each a function of (spark, data_dir)
* ``streaming``  Structured Streaming jobs and idempotent sinks
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
