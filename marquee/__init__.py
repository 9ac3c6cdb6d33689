"""marquee: cinema-chain data work on Spark.

Cleans CSV exports whose cells hold Python-style list literals into typed
array columns, profiles the search log and ticket sales by user location, and
cuts the movie catalog into per-site fragments.  Every job is a lazy
DataFrame plan made of Spark's built-in expressions; only sinks run actions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
