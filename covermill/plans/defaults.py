"""Default report dates. Jobs take dates as arguments, never from the system clock."""

from datetime import date

from covermill.operators.periods import Calendar

CALENDAR = Calendar()
CLOSING_MONTH = "2023-06"
RUN_DATE = date(2023, 9, 30)
REPORT_DATE = date(2023, 6, 20)
CAMPAIGN = "compare_a"
