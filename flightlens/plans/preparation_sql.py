"""DuckDB SQL equivalents of the jobs in :mod:`flightlens.plans.preparation`."""

from flightlens.columns import FLIGHT_TYPES, TIME_FEATURES
from flightlens.plans.shared_sql import (
    ENRICHED,
    FLIGHTS,
    HAS_CALENDAR,
    HOLIDAYS,
    IS_DEPARTED,
    IS_MODELING,
    VALIDATED_LINES,
    MASTER,
    PREPARED,
    field_text,
    field_value,
)

ENRICH_FLIGHTS_SQL = f"""
SELECT flight_id, flight_date, origin_state, destination_state, is_us_holiday, is_day_before_us_holiday FROM {ENRICHED}
"""

MODELING_TABLE_SQL = f"""
SELECT flight_id, coalesce(tail_number, 'UNK') AS tail_number, scheduled_time, distance, departure_delay,
       origin_state, destination_state, is_us_holiday, is_day_before_us_holiday, {", ".join(TIME_FEATURES)}
FROM {PREPARED}
"""

AIRPORT_COORDINATES_SQL = f"""
SELECT iata_code AS iata, latitude AS lat, longitude AS lon
FROM {MASTER} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

HOLIDAY_CALENDAR_SQL = f"""
SELECT holiday_date, is_observed FROM {HOLIDAYS}
WHERE rule_year BETWEEN (SELECT min(year) FROM flights) AND (SELECT max(year)::BIGINT + 1 FROM flights)
"""

FIRST_ROWS_RUN_SQL = " UNION ALL ".join(f"""
    SELECT {limit}::BIGINT AS nrows_limit, count(*) AS rows_loaded, max(flight_id) AS last_flight_id,
           count(*) FILTER ({IS_MODELING}) AS rows_modeling,
           median(scheduled_time) FILTER ({IS_MODELING}) AS median_scheduled_time,
           median(distance) FILTER ({IS_MODELING}) AS median_distance
    FROM (SELECT * FROM {FLIGHTS} ORDER BY flight_id LIMIT {limit})
    """ for limit in (2000, 500000))

POPULATION_FUNNEL_SQL = f"""
WITH f AS {FLIGHTS},
stages(stage_no, stage, n_rows, n_delayed) AS (
    SELECT 1, 'loaded', count(*), sum(label) FROM f
    UNION ALL SELECT 2, 'not_cancelled', count(*), sum(label) FROM f WHERE cancelled = 0
    UNION ALL SELECT 3, 'departed', count(*), sum(label) FROM f WHERE {IS_DEPARTED}
    UNION ALL SELECT 4, 'modeling', count(*), sum(label) FROM f WHERE {IS_MODELING}
    UNION ALL SELECT 5, 'complete', count(*), sum(label) FROM f WHERE {IS_MODELING} AND {HAS_CALENDAR})
SELECT stage_no, stage, n_rows, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_dropped,
       coalesce(n_delayed, 0)::BIGINT AS n_delayed
FROM stages
"""

NUMERIC_COERCION_AUDIT_SQL = f"WITH lines AS {VALIDATED_LINES} " + " UNION ALL ".join(
    f"""
    SELECT file_name, '{name}' AS column_name, count(*) - count(raw) AS n_missing, count(parsed) AS n_parsed,
           count(raw) - count(parsed) AS n_failed, min(raw) FILTER (parsed IS NULL) AS failed_example
    FROM (SELECT file_name, {field_text(name)} AS raw, {field_value(name)} AS parsed
          FROM lines WHERE is_accepted AND '{name.upper()}' IN header)
    GROUP BY file_name
    """ for name, data_type in FLIGHT_TYPES.items() if data_type != "string"
)

REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, line_text, CASE WHEN header IS NULL THEN 'no_header' ELSE 'too_many_fields' END AS reason
FROM {VALIDATED_LINES} WHERE NOT is_accepted
"""

REPAIR_AUDIT_SQL = f"""
SELECT issue, n, n / nullif(total, 0) AS share
FROM (
    SELECT count(*) AS total,
           count(*) - count(flight_date) AS invalid_date,
           count(*) - count(scheduled_departure) AS missing_scheduled_departure,
           count(*) - count(scheduled_time) AS missing_scheduled_time,
           count(*) - count(distance) AS missing_distance,
           count(*) - count(tail_number) AS missing_tail_number,
           count(*) FILTER (scheduled_departure < 0 OR scheduled_departure > 2359 OR scheduled_departure % 100 > 59)
               AS clamped_scheduled_departure,
           count(*) FILTER (origin_state = 'UNK') AS unknown_origin_state,
           count(*) FILTER (destination_state = 'UNK') AS unknown_destination_state
    FROM {ENRICHED} WHERE {IS_MODELING})
UNPIVOT (n FOR issue IN (COLUMNS(* EXCLUDE (total))))
"""

UNMATCHED_AIRPORTS_SQL = f"""
WITH traffic AS (
    SELECT code, count(*) FILTER (role = 'origin_airport') AS n_departures,
           count(*) FILTER (role = 'destination_airport') AS n_arrivals
    FROM flights UNPIVOT (code FOR role IN (origin_airport, destination_airport)) GROUP BY code),
checked AS (
    SELECT code AS airport, n_departures, n_arrivals, m.iata_code IS NOT NULL AS in_master,
           m.state IS NOT NULL AS has_state, m.latitude IS NOT NULL AND m.longitude IS NOT NULL AS has_coordinates,
           EXISTS (SELECT 1 FROM airports_geo WHERE iata = code) AS in_geo
    FROM traffic LEFT JOIN {MASTER} m ON m.iata_code = code)
SELECT * FROM checked WHERE NOT (in_master AND has_state AND has_coordinates AND in_geo)
"""
