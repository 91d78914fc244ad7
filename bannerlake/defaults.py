"""Default dates and business parameters for jobs."""

from datetime import date, timedelta

RUN_DATE = date(2024, 6, 1)
NEXT_RUN_DATE = date(2024, 6, 4)
MODEL_CUTOFF = date(2024, 5, 1)

ATTRIBUTION_PERIOD = timedelta(hours=168)
SESSION_GAP = timedelta(minutes=30)

# Labels in the app's action lists.
SIGN_UP = "регистрация"
FIRST_ORDER = "первый заказ"
