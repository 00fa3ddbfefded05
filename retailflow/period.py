"""Default dates for the built-in queries."""

from datetime import date

# The last day of the reporting period, also the reference date for calculating ages.
LAST_DAY = date(2023, 2, 28)
DAY_AFTER = date(2023, 3, 1)

# Models train on the days between these dates and predict the week starting on PREDICTED_WEEK.
FIRST_DAY = date(2023, 2, 1)
PREDICTED_WEEK = date(2023, 2, 22)

# The saved state of existing buyers is built from orders received before this date.
STATE_CUTOFF_DATE = date(2023, 2, 15)
