"""feedmart: news-feed analytics on Spark.

Turns RSS and Atom feed landings into a snowflake store of articles, sources and
categories, removes repeated articles, and maintains a per-category report of
totals, per-source counts, last-day counts, daily averages, busiest days and
weekday distributions.  Every job is a DataFrame plan; see README.md.
"""

__all__ = ["session", "schemas"]
