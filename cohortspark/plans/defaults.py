"""Default parameters for the stored reports. Each can be overridden through job arguments."""

from datetime import date

from cohortspark.functions.dates import to_day_key

# The app that the KPI reports cover.
APP_ID = 7101
# The first day with activity data, and the last day with complete data.
FIRST_ACTIVITY_DATE = date(2025, 1, 1)
AS_OF = date(2026, 1, 31)
# Start date for reports and cohorts.
START_DATE = date(2025, 3, 1)
START_DAY = to_day_key(START_DATE)
# Six-month reporting period for the country reports.
PERIOD_START = date(2025, 7, 1)
PERIOD_END = date(2025, 12, 31)
# Markets monitored for next-day retention: Thailand, the Philippines, the United States.
KEY_MARKETS = ("泰国", "菲律宾", "美国")
# List names in ``search_ids``: IDs from support tickets, and the large permanent watchlist.
TICKET_LIST = "ticket"
WATCHLIST = "watchlist"
# Formats requested for the full event export, as raw user input. PDF is reported as unsupported.
REQUESTED_FORMATS = (" CSV", "tsv", "pdf", "txt", "json")
