"""strata: layered (bronze / silver / gold) streaming analytics on Spark.

Taxi-trip messages arrive from an event broker as JSON bytes. The bronze layer
parses them into typed rows, the silver layer conforms names and timestamps, and
the gold layer keeps running per-vendor totals. Every transform is a plain
``DataFrame -> DataFrame`` function, so the same code serves batch backfills,
structured streams and ad-hoc reports.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
