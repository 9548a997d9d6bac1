"""salesdesk: Spark-native reports and data checks for a telesales company and its client books.

The library is a set of lazy ``DataFrame -> DataFrame`` functions (``plans``) built from a few
reusable operators (``operators``) and column expressions (``functions``), plus CSV/Parquet
sources and sinks (``sources``), batch jobs (``jobs``) and Structured Streaming jobs
(``streaming``).  Nothing here collects data to the driver; every step is a Spark plan.
"""

__all__ = ["schemas"]
