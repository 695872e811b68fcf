"""DuckDB SQL equivalents of the jobs in :mod:`flightlens.plans.maps`."""

from flightlens.operators.map_layers import AIRPORT_COLORS, ROUTE_COLORS
from flightlens.plans.delays_sql import AIRPORT_DELAY_PROFILE_SQL, TOP_ROUTES_SQL
from flightlens.plans.preparation_sql import AIRPORT_COORDINATES_SQL
from flightlens.plans.shared_sql import without_nan


def _color(stops: tuple[str, str, str]) -> str:
    """Build a SQL expression that interpolates a hex colour on a three-stop gradient at position ``along`` (0 to 1)."""
    channels = [
        f"floor(CASE WHEN along <= 0.5 THEN {low} + 2 * along * ({middle - low}) "
        f"ELSE {middle} + (2 * along - 1) * ({high - middle}) END + 0.5)::INT"
        for low, middle, high in zip(*(bytes.fromhex(stop[1:]) for stop in stops))
    ]
    return f"printf('#%02x%02x%02x', {', '.join(channels)})"


AIRPORT_MAP_LAYER_SQL = f"""
WITH located AS (
    SELECT airport, {without_nan("lat", "lon")}, n_flights, mean_dep_delay,
           least(greatest(mean_dep_delay / greatest(quantile_cont(mean_dep_delay, 0.95) OVER (), 1), 0), 1) AS along
    FROM ({AIRPORT_DELAY_PROFILE_SQL}) JOIN airports_geo ON iata = airport)
SELECT * EXCLUDE (along), 4 + least(18, n_flights / 5000) AS radius, {_color(AIRPORT_COLORS)} AS color,
       printf('%s: atraso medio %.1f min, voos %d', airport, floor(10 * mean_dep_delay + 0.5) / 10, n_flights)
           AS caption
FROM located
"""

ROUTE_MAP_LAYER_SQL = f"""
WITH located AS (
    SELECT origin_airport, destination_airport, n_flights, mean_delay,
           o.lat AS o_lat, o.lon AS o_lon, d.lat AS d_lat, d.lon AS d_lon,
           quantile_cont(mean_delay, 0.1) OVER () AS p10, quantile_cont(mean_delay, 0.9) OVER () AS p90
    FROM ({TOP_ROUTES_SQL})
    JOIN ({AIRPORT_COORDINATES_SQL}) o ON o.iata = origin_airport
    JOIN ({AIRPORT_COORDINATES_SQL}) d ON d.iata = destination_airport),
placed AS (SELECT *, least(greatest((mean_delay - p10) / greatest(p90 - p10, 1), 0), 1) AS along FROM located)
SELECT * EXCLUDE (p10, p90, along),
       coalesce(1 + 2 * ln(1 + n_flights) / ln(1 + nullif(max(n_flights) OVER (), 0)), 1) AS weight,
       {_color(ROUTE_COLORS)} AS color,
       printf('%s → %s: n=%d, atraso medio %.1f min', origin_airport, destination_airport, n_flights,
              floor(10 * mean_delay + 0.5) / 10) AS caption
FROM placed
"""

MAP_LAYER_EXTENTS_SQL = f"""
SELECT 'airports' AS layer, median(lat) AS center_lat, median(lon) AS center_lon, 0::DOUBLE AS color_min,
       greatest(quantile_cont(mean_dep_delay, 0.95), 1) AS color_max, count(*) AS n_rows, max(n_flights) AS max_flights
FROM ({AIRPORT_MAP_LAYER_SQL}) HAVING count(*) > 0
UNION ALL
SELECT 'routes', median((o_lat + d_lat) / 2), median((o_lon + d_lon) / 2), quantile_cont(mean_delay, 0.1),
       greatest(quantile_cont(mean_delay, 0.9), quantile_cont(mean_delay, 0.1) + 1), count(*), max(n_flights)
FROM ({ROUTE_MAP_LAYER_SQL}) HAVING count(*) > 0
"""
