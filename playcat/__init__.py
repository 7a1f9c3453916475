"""playcat: playlist catalog pipelines on Spark.

Turns landed playlist API responses and entity messages into clean album,
artist and song tables and one deduplicated, alphabetically numbered catalog,
then stages and loads that catalog into a table. Every job is expressed with
the DataFrame / Spark SQL / Structured Streaming APIs so that Catalyst plans
it and the work spreads over the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
