"""DuckDB reference queries for the exact results of :mod:`flightlens.plans.delays`."""

from flightlens.plans.shared_sql import (
    DELAY_AGGREGATES,
    DEPARTED,
    FLIGHTS,
    IS_DEPARTED,
    MODELING,
    PREPARED,
    PROFILE_COLUMNS,
)

AIRPORT_DELAY_PROFILE_SQL = f"""
SELECT origin_airport AS airport, {PROFILE_COLUMNS} FROM {MODELING} WHERE origin_airport IS NOT NULL GROUP BY ALL
"""

SUPPORTED_AIRPORTS_SQL = f"""
WITH ranked AS (
    SELECT airport, n_flights, row_number() OVER (ORDER BY n_flights DESC) AS place FROM ({AIRPORT_DELAY_PROFILE_SQL})),
starts AS (SELECT unnest([least(greatest(floor(0.008 * count(*)), 8), 200), 10000000])::BIGINT AS start_bar
           FROM {MODELING}),
bars AS (
    SELECT min_airports, start_bar, greatest(1, least(start_bar, coalesce(n_flights, 0))) AS final_bar
    FROM (SELECT unnest([6, 12]) AS min_airports, start_bar FROM starts) LEFT JOIN ranked ON place = min_airports)
SELECT min_airports, start_bar, airport, n_flights, final_bar FROM bars JOIN ranked ON n_flights >= final_bar
"""

ROUTE_DELAY_PROFILE_SQL = f"""
SELECT origin_airport, destination_airport, count(flight_number) AS n_flights, avg(departure_delay) AS mean_delay
FROM {MODELING} WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY ALL
"""

TOP_ROUTES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n_flights DESC, origin_airport, destination_airport)::INT AS place
FROM ({ROUTE_DELAY_PROFILE_SQL}) QUALIFY place <= 120
"""

DELAY_BREAKDOWNS_SQL = f"""
WITH shown AS (
    SELECT *, CASE dimension WHEN 'airline' THEN 12 WHEN 'origin_airport' THEN 20 WHEN 'origin_state' THEN 30 END AS cap
    FROM {DELAY_AGGREGATES}
    WINDOW whole AS (PARTITION BY dimension)
    QUALIFY (cap IS NULL OR row_number() OVER (PARTITION BY dimension ORDER BY n DESC, group_key) <= cap)
        AND (dimension <> 'origin_state' OR (sum(n) OVER whole > 100 AND count(*) OVER whole > 1)))
SELECT dimension, group_key, n, delay_rate, row_number() OVER (
    PARTITION BY dimension ORDER BY CASE WHEN cap IS NULL THEN group_key::DOUBLE ELSE -delay_rate END, group_key
)::INT AS place
FROM shown
"""

CALENDAR_DELAY_RATES_SQL = f"""
SELECT feature, feature_value, count(*) AS n, avg(label) AS delay_rate, avg(departure_delay) AS mean_delay
FROM {PREPARED} UNPIVOT (feature_value FOR feature IN (
    season, is_weekend, is_rush_morning, is_rush_evening, is_us_holiday, is_day_before_us_holiday))
GROUP BY ALL
"""

DELAY_HISTOGRAM_SQL = f"""
WITH delays AS (SELECT least(greatest(departure_delay, -50), 120) AS x FROM {DEPARTED}),
span AS (
    SELECT min(x) - 0.5 * (min(x) = max(x))::INT AS lo, max(x) + 0.5 * (min(x) = max(x))::INT AS hi
    FROM delays HAVING count(*) > 0),
bins AS (
    SELECT bin::INT AS bin, lo + bin * (hi - lo) / 80 AS bin_low, lo + (bin + 1) * (hi - lo) / 80 AS bin_high
    FROM (SELECT *, unnest(range(80)) AS bin FROM span))
SELECT bin, bin_low, bin_high, count(x) AS n
FROM bins LEFT JOIN delays ON x >= bin_low AND x < bin_high + (bin = 79)::INT GROUP BY ALL
"""

TOP_AIRLINE_FLIGHTS_SQL = f"""
SELECT flight_id, airline, label, least(greatest(departure_delay, -30), 90) AS delay_clipped
FROM {DEPARTED}
WHERE airline IN (
    SELECT airline FROM {DEPARTED} WHERE airline IS NOT NULL GROUP BY airline ORDER BY count(*) DESC, airline LIMIT 12)
"""

AIRLINE_LETTER_VALUES_SQL = f"""
WITH carriers AS (
    SELECT airline, count(*) AS n, median(delay_clipped) AS median_delay, list_sort(list(delay_clipped)) AS delays,
           greatest(1, floor(log2(n))::INT - 3) AS k, row_number() OVER (ORDER BY avg(label) DESC, airline) AS place
    FROM ({TOP_AIRLINE_FLIGHTS_SQL}) GROUP BY airline),
positions AS (
    SELECT *, (n - 1) * pow(0.5, depth + 1) + 1 AS low, n + 1 - low AS high
    FROM (SELECT *, unnest(range(1, k + 1)) AS depth FROM carriers)),
levels AS (
    SELECT *, [delays[floor(p)::INT] + (p - floor(p)) * (delays[ceil(p)::INT] - delays[floor(p)::INT])
               FOR p IN [low, high]] AS bounds
    FROM positions)
SELECT airline, depth::INT AS depth, bounds[1] AS lower_value, bounds[2] AS upper_value, median_delay, n,
       min(len([x FOR x IN delays IF x < bounds[1] OR x > bounds[2]])) OVER (PARTITION BY airline) AS n_outliers,
       place::INT AS place
FROM levels
"""

AIRLINE_SCORECARD_SQL = f"""
SELECT f.airline, listed.airline AS airline_name, count(*) AS n_rows, count(*) FILTER (cancelled <> 0) AS n_cancelled,
       count(*) FILTER (diverted <> 0) AS n_diverted, count(*) FILTER ({IS_DEPARTED}) AS n_departed,
       avg(label) FILTER ({IS_DEPARTED}) AS delay_rate, avg(departure_delay) FILTER ({IS_DEPARTED}) AS mean_delay,
       median(departure_delay) FILTER ({IS_DEPARTED}) AS median_delay
FROM {FLIGHTS} f LEFT JOIN airlines listed ON listed.iata_code = f.airline
WHERE f.airline IS NOT NULL GROUP BY ALL
"""
