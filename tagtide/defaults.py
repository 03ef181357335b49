"""Default job parameters."""

# The tag whose community share is tracked daily.
MAIN_TAG = "office-js"

# The tags whose answerers are profiled.
EXPERTISE_TAGS = ("outlook-addin", "outlook-web-addins", "excel-addins", "word-addins")

# The tag used for topic modeling, and the age of the input snapshot in days.
TOPIC_TAG = "outlook-addin"
TOPIC_SNAPSHOT_AGE = 2

# Display name substrings that identify vendor staff.
STAFF_MARKERS = ("ACME", "AcmeCorp")

# API rate limits, in requests per day and per second.
DAILY_QUOTA = 10_000
REQUEST_RATE = 25.0

# Maps spelling variants and synonyms to their canonical token.
SYNONYMS = {
    "add-in": "addin",
    "add-ins": "addin",
    "addins": "addin",
    "installed": "install",
    "installing": "install",
    "outlook.mailitem": "mailitem",
    "office.js": "javascript",
}

# Domain-specific stop words, applied in addition to the stop-word table.
EXTRA_STOP_WORDS = ("yyyy", "application")

# Document frequency bounds for vocabulary terms: minimum count and maximum fraction.
MIN_DF = 10
MAX_DF = 0.5
