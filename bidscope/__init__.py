"""bidscope: batch and streaming analytics for mobile ad-bidding logs on Spark.

The library turns raw comma-separated bid logs into a typed table, reports the
request / bid / win / impression / click / spend / cost funnel by geography,
app and other dimensions, repairs app names from a dictionary, builds device
tag profiles and exports the results.  Every job is a DataFrame plan, so Spark
optimizes, partitions and scales it.
"""

__version__ = "0.1.0"
