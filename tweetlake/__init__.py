"""tweetlake: analytics over archives of newline-delimited JSON tweets, on Spark.

The package answers questions about tweet archives (counts per country,
language, author and hashtag, top-k rankings, per-user and per-tag lookups),
turns raw archives into typed tables with a report of rejected lines, keeps
saved count files and stored tweet tables up to date, and runs the same
counts continuously with Structured Streaming.

Every operator is a function from DataFrame to DataFrame built from Spark's
own expressions, so Catalyst prunes columns, pushes filters to the scan and
plans partial aggregation before every shuffle.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
