"""transitcounts: timetable and passenger-count analytics on Spark.

The package turns timetable deliveries (X10 text files) into dated trips and
stop times, answers station, departure and trip lookups in bulk, reconciles the
passenger counts that several devices upload for one trip, checks and fills
them, and renders exchange messages.  Every operator is a DataFrame ->
DataFrame function; nothing is collected to the driver.
"""

from transitcounts.session import get_session, table

__all__ = ["get_session", "table"]
