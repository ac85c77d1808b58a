"""sdkpulse: usage analytics for mobile-app SDK logs on Apache Spark.

The library turns raw SDK log lines into a validated, normalised event log,
keeps first-seen registries of the users of every app and in-app component,
and reports active users, new users, sessions, visit frequency, session
length, hour of day, page views and dimension breakdowns per day, ISO week
or month.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation for every report.
"""

__version__ = "0.1.0"
