"""Default settings shared across jobs."""

from datetime import datetime

# Reference time for the predefined queries. Jobs never read the system clock, so reruns are deterministic.
AS_OF = datetime(2024, 11, 4)

# Batch number of the extract taken at AS_OF. Batch numbers increment hourly.
AS_OF_BATCH = 3744

# Time zone of the home terminal, which defines duty day boundaries.
LOCAL_ZONE = "America/Toronto"

# Sentinel values the telematics service uses for an unidentified driver or device.
UNKNOWN_DRIVER = "UnknownDriverId"
NO_DEVICE = "NoDeviceId"

# Telematics accounts shared by multiple people, such as the yard account.
SHARED_ACCOUNTS = ("b1",)

# Safety rules whose exception events are monitored.
WATCHED_RULES = (
    "RulePostedSpeedingId",
    "RuleHarshBrakingId",
    "RuleHarshCorneringId",
    "RuleSeatbeltId",
    "RuleJackrabbitStartsId",
    "custom1",
    "custom2",
    "custom3",
)

# Denylist of HR profiles that do not represent real employees.
DENIED_PROFILES = ("test-account",)

# HR group type that identifies a work location.
LOCATION_TYPE = "gt-location"
