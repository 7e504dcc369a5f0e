"""Workforce and training analytics on Spark.

The package cleans calendar exports, meeting attendance reports, weekly
timesheets and the employee roster; checks them against the table rules;
keeps a type 2 history of employee changes; and models the result as a star
schema with absence, attendance and time-worked reports.  Every step is a
DataFrame function, so Spark plans and distributes the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
