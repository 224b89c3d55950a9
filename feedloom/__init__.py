"""feedloom: public-transport schedule feeds as Spark DataFrame jobs.

Reads GTFS feeds (raw tables or downloaded zip archives), types and validates
them, publishes typed tables and the route_to_stop and stop_times_by_stop
views, exports SQL scripts, and answers schedule and network questions.
"""

from feedloom.specs import FEED_TABLES, TABLES, spec

__all__ = ["FEED_TABLES", "TABLES", "spec"]
