"""Spark reports for an appointment-based service business (a chain of massage salons).

From a table of performed procedures (sessions), a price list (procedures), client cards and
booking requests (claims), the library computes daily and monthly revenue, working time and
hourly yield, best-selling services, tie-aware client leaderboards, a combined monthly summary,
dashboard and digest tables, data-quality profiles, booking analytics, and incremental and
streaming versions of the main reports.  Every report is a lazy DataFrame built from Spark
built-ins, so the same code runs on a laptop or on a cluster.
"""

from salonspark.tables import SalonTables

__all__ = ["SalonTables"]
