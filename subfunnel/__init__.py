"""Daily subscription-funnel analytics on Spark.

From web sessions, channel attribution, signups, subscription records and billing
transactions, the library computes day-by-day funnel metrics (sessions, visitors,
signups, new and returning subscription starts, first payments and terminations) per
marketing channel, country, plan, acquisition offer and paying status, with last
year's figures aligned to this year's calendar.

Every step is a DataFrame-to-DataFrame function built from Spark's own operators, so
Catalyst plans the joins, aggregations and scans.
"""

from subfunnel.config import MERGED, STACKED, Profile, ReportConfig

__all__ = ["MERGED", "STACKED", "Profile", "ReportConfig"]
