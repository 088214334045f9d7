"""Default cutoff dates for the folder-level entry points."""

from datetime import date, datetime

# End of the initial load of the monthly revenue summary, by recording time.
FIRST_LOAD_END = datetime(2024, 1, 1)

# Train/test split: models are trained on data before this date and tested on the rest.
TEST_FROM = date(2023, 1, 1)

# Discharges on or after this date lack a full 30-day follow-up by the end of the period.
OUTCOMES_KNOWN_BEFORE = date(2024, 6, 1)

# First month of the forecast horizon.
FORECAST_FROM = date(2023, 7, 1)

# Retention cutoff: patients not seen at or after this time are archived.
RETAINED_FROM = datetime(2019, 7, 1)
