"""DuckDB subqueries shared by the SQL versions of the jobs."""

from flightlens.columns import FLIGHT_TYPES


def without_nan(*column_names: str) -> str:
    """Build select-list expressions that convert NaN to null in the given columns.

    DuckDB can optimize ``isnan`` and ``nullif`` away on Parquet files, so these queries use ``isfinite`` instead.
    """
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in column_names
    )


# Filters a full calendar by the holiday rules, whereas the Spark job computes each date directly from its rule.
HOLIDAYS = """(
    WITH days AS (
        SELECT d::DATE AS d, year(d) AS rule_year, month(d) AS m, day(d) AS dom, isodow(d) AS dow,
               (day(d) + 6) // 7 AS nth
        FROM range(DATE '1986-01-01', DATE '2101-01-01', INTERVAL 1 DAY) t(d)),
    actual AS (
        SELECT * FROM days
        WHERE (m, dom) IN ((1, 1), (7, 4), (11, 11), (12, 25)) OR (m = 6 AND dom = 19 AND rule_year >= 2021)
           OR (m, dow, nth) IN ((1, 1, 3), (2, 1, 3), (9, 1, 1), (10, 1, 2), (11, 4, 4))
           OR (m = 5 AND dow = 1 AND month(d + 7) = 6))
    SELECT rule_year, d AS holiday_date, false AS is_observed FROM actual
    UNION ALL SELECT rule_year, CASE dow WHEN 6 THEN d - 1 ELSE d + 1 END, true FROM actual WHERE dow >= 6
)"""

MASTER = f"""(
    SELECT * REPLACE ({without_nan("latitude", "longitude")})
    FROM airports WHERE iata_code IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY iata_code)
)"""


def with_flight_date(table: str) -> str:
    """Build a subquery that adds ``flight_date`` and ``dep_hour`` and converts NaN durations and distances to null."""
    return f"""(
        SELECT * REPLACE ({without_nan("scheduled_time", "distance")}),
               CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
                    THEN try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS flight_date,
               least(greatest(floor(coalesce(scheduled_departure, 0) / 100), 0), 23)::INT AS dep_hour
        FROM {table}
    )"""


FLIGHTS = f"""(
    SELECT *, coalesce(departure_delay > 15, false)::INT AS label
    FROM (SELECT * REPLACE ({without_nan("departure_delay")}) FROM {with_flight_date("flights")})
)"""

IS_DEPARTED = "cancelled = 0 AND departure_delay IS NOT NULL"
IS_MODELING = f"{IS_DEPARTED} AND diverted = 0"
HAS_CALENDAR = "month IS NOT NULL AND day IS NOT NULL AND day_of_week IS NOT NULL"

DEPARTED = f"(SELECT * FROM {FLIGHTS} WHERE {IS_DEPARTED})"
MODELING = f"(SELECT * FROM {FLIGHTS} WHERE {IS_MODELING})"

PROFILE_COLUMNS = """count(flight_number) AS n_flights, avg(departure_delay) AS mean_dep_delay,
    median(departure_delay) AS median_dep_delay, avg(label) AS pct_gt15"""


def enrich_sql(flights_sql: str) -> str:
    """Add origin and destination states and holiday flags to a subquery that has a ``flight_date`` column."""
    return f"""(
        SELECT f.*, coalesce(o.state, 'UNK') AS origin_state, coalesce(d.state, 'UNK') AS destination_state,
               (today.holiday_date IS NOT NULL)::INT AS is_us_holiday,
               (tomorrow.holiday_date IS NOT NULL)::INT AS is_day_before_us_holiday
        FROM {flights_sql} f
        LEFT JOIN {MASTER} o ON f.origin_airport = o.iata_code
        LEFT JOIN {MASTER} d ON f.destination_airport = d.iata_code
        LEFT JOIN {HOLIDAYS} today ON f.flight_date = today.holiday_date
        LEFT JOIN {HOLIDAYS} tomorrow ON f.flight_date + 1 = tomorrow.holiday_date
    )"""


def prepare_sql(flights_sql: str) -> str:
    """Enrich a subquery, impute duration and distance with the modeling flights' medians, and add time features."""
    return f"""(
        SELECT * REPLACE (
                   coalesce(scheduled_time, (SELECT median(scheduled_time) FROM {MODELING})) AS scheduled_time,
                   coalesce(distance, (SELECT median(distance) FROM {MODELING})) AS distance),
               least((coalesce(scheduled_departure, 0) % 100 + 100) % 100, 59) AS dep_minute,
               CASE WHEN month IN (12, 1, 2) THEN 1 WHEN month IN (3, 4, 5) THEN 2 WHEN month IN (6, 7, 8) THEN 3
                    WHEN month IS NOT NULL THEN 4 END AS season,
               coalesce(day_of_week >= 6, false)::INT AS is_weekend,
               (dep_hour BETWEEN 6 AND 9)::INT AS is_rush_morning, (dep_hour BETWEEN 16 AND 20)::INT AS is_rush_evening,
               sin(2 * pi() * (day_of_week::DOUBLE - 1) / 7) AS sin_dow,
               cos(2 * pi() * (day_of_week::DOUBLE - 1) / 7) AS cos_dow,
               sin(2 * pi() * (month::DOUBLE - 1) / 12) AS sin_month,
               cos(2 * pi() * (month::DOUBLE - 1) / 12) AS cos_month,
               sin(2 * pi() * dep_hour / 24) AS sin_hour, cos(2 * pi() * dep_hour / 24) AS cos_hour
        FROM {enrich_sql(flights_sql)}
    )"""


ENRICHED = enrich_sql(FLIGHTS)
PREPARED = prepare_sql(MODELING)

DELAY_AGGREGATES = f"""(
    SELECT dimension, group_key, count(*) AS n, sum(label)::BIGINT AS n_delayed, avg(label) AS delay_rate
    FROM (
        SELECT label, day_of_week::TEXT AS day_of_week, month::TEXT AS month, dep_hour::TEXT AS dep_hour, airline,
               origin_airport, nullif(origin_state, 'UNK') AS origin_state
        FROM {enrich_sql(DEPARTED)})
    UNPIVOT (group_key FOR dimension IN (day_of_week, month, dep_hour, airline, origin_airport, origin_state))
    GROUP BY ALL
)"""

VALIDATED_LINES = """(
    WITH split AS (
        SELECT file_name, line_no, line_text,
               [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM flight_lines WHERE trim(line_text, ' ') <> '')
    SELECT l.*, h.fields AS header, coalesce(len(l.fields) <= len(h.fields), false) AS is_accepted
    FROM split l LEFT JOIN split h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no > 1
)"""


def field_text(name: str) -> str:
    """Build an expression for a column's raw text in ``VALIDATED_LINES``, converting missing-value markers to null."""
    field_expr = f"fields[list_position(header, '{name.upper()}')]"
    return f"CASE WHEN {field_expr} NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL') THEN {field_expr} END"


def field_value(name: str) -> str:
    """Build an expression that casts a flight column in ``VALIDATED_LINES`` to its declared type."""
    text = field_text(name)
    number = rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""
    return {
        "string": text,
        "double": number,
        "int": f"try_cast(trunc({number}) AS INT)",
    }[FLIGHT_TYPES[name]]


TYPED_LINES = f"""(
    SELECT * EXCLUDE (header) REPLACE (CASE WHEN 'DIVERTED' IN header THEN diverted ELSE 0 END AS diverted)
    FROM (SELECT file_name, header, {", ".join(f"{field_value(name)} AS {name}" for name in FLIGHT_TYPES)}
          FROM {VALIDATED_LINES} WHERE is_accepted)
)"""
