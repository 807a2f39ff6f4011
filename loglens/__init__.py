"""loglens: web-server log analytics and the data jobs around it, on Spark.

Parse raw access logs into Parquet and report on traffic, errors and visitors;
join web activity to account records; query JSON and delimited files; load
warehouse tables and import relational tables over JDBC; and filter, count and
archive streams of text lines with Structured Streaming.
"""
