"""Column groups, schemas and constants shared across the library."""

SEED = 42

# A flight is "delayed" when it departs strictly more than this many minutes late.
DELAY_THRESHOLD = 15

# Delay clipping bounds, in minutes, for each use case.
TARGET_RANGE = (-50.0, 180.0)
HISTOGRAM_RANGE = (-50.0, 120.0)
DISPLAY_RANGE = (-30.0, 90.0)

# Sentinels for unknown values, grouped rare categories and masked labels.
UNKNOWN = "UNK"
OTHER = "__OTHER__"
UNLABELED = -1

# Schema of the flight columns that the jobs read. Other columns are passed through and profiled.
FLIGHT_TYPES = {
    "year": "int",
    "month": "int",
    "day": "int",
    "day_of_week": "int",
    "airline": "string",
    "flight_number": "int",
    "tail_number": "string",
    "origin_airport": "string",
    "destination_airport": "string",
    "scheduled_departure": "int",
    "scheduled_time": "double",
    "distance": "double",
    "departure_delay": "double",
    "cancelled": "int",
    "diverted": "int",
}

DATE_PARTS = ("year", "month", "day")
ROUTE_COLUMNS = ("origin_airport", "destination_airport")
STATE_COLUMNS = ("origin_state", "destination_state")
HOLIDAY_FLAGS = ("is_us_holiday", "is_day_before_us_holiday")
IMPUTED_COLUMNS = ("scheduled_time", "distance")
TIME_FEATURES = (
    "dep_hour",
    "dep_minute",
    "season",
    "is_weekend",
    "is_rush_morning",
    "is_rush_evening",
    "sin_dow",
    "cos_dow",
    "sin_month",
    "cos_month",
    "sin_hour",
    "cos_hour",
)

# Delay model features, in feature-vector order. Limited to values known before departure to avoid leakage.
NUMERIC_PREDICTORS = (
    "month",
    "day",
    "day_of_week",
    *IMPUTED_COLUMNS,
    *TIME_FEATURES,
    *HOLIDAY_FLAGS,
)
CATEGORICAL_PREDICTORS = ("airline", *ROUTE_COLUMNS, *STATE_COLUMNS)
PREDICTORS = (*NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS)

# Features for the unsupervised jobs: per flight, and per airport or route.
FLIGHT_MEASURES = (
    "distance",
    "scheduled_time",
    "dep_hour",
    "month",
    "day_of_week",
    "departure_delay",
)
PROFILE_MEASURES = ("n_flights", "mean_dep_delay", "median_dep_delay", "pct_gt15")
