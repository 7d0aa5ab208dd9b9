"""Business constants shared across jobs."""

from datetime import date, timedelta

SNAPSHOT_DATE = date(2026, 8, 31)
HORIZON_30D = SNAPSHOT_DATE + timedelta(days=30)
HORIZON_90D = SNAPSHOT_DATE + timedelta(days=90)

SEED = 42

# Scores at or above the threshold predict the positive class. The saved model's threshold was selected on
# validation data and is never retuned.
DEFAULT_THRESHOLD = 0.5
SAVED_MODEL_THRESHOLD = 0.49

# Maximum number of rows the assistant returns.
ROW_LIMIT = 200
