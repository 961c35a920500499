"""Reporting period used by the predefined queries.

The underlying functions take these dates as arguments, so they also work for any other period.
"""

from datetime import date, datetime

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 3, 31)

# Midnight at the end of LAST_DAY.
PERIOD_END_TIME = datetime(2025, 4, 1)

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2025, 3, 1)

# First day of the 14-day forecast horizon.
FORECAST_START = date(2025, 3, 18)

# Last day of each month in the period.
MONTH_ENDS = (date(2025, 1, 31), date(2025, 2, 28), LAST_DAY)
