"""Business constants shared across jobs."""

# The market whose search interest is polled daily, and its reporting time zone.
HOME_COUNTRY = "TH"
HOME_TIME_ZONE = "Asia/Bangkok"

# Default genre for label comparisons.
FOCUS_GENRE = "GL"

# Maximum number of video IDs per request to the statistics service.
REQUEST_SIZE = 50

# Maximum number of requests to the statistics service per UTC day.
DAILY_QUOTA = 10_000

# The daily search job uses first attempts only; the poller logs up to three per keyword.
DAILY_ATTEMPT_LIMIT = 1
MAX_ATTEMPTS = 3
