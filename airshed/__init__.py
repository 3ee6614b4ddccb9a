"""airshed: air-quality time-series analytics on Spark.

Every job is a DataFrame-to-DataFrame transformation over many monitoring
stations at once. Statistics and row-offset windows are scoped to a series
key (``station_id`` by default), so one station gives the answer the
single-station pipeline would give, while thousands of stations run as one
distributed plan.
"""

__version__ = "0.1.0"
