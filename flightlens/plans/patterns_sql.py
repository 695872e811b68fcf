"""DuckDB SQL equivalent of the deterministic airport silhouette job in :mod:`flightlens.plans.patterns`."""

from flightlens.columns import PROFILE_MEASURES
from flightlens.plans.delays_sql import AIRPORT_DELAY_PROFILE_SQL
from flightlens.plans.shared_sql import MASTER

_COORDINATES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0)"
    for name in PROFILE_MEASURES
)

AIRPORT_SILHOUETTE_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT p.airport, coalesce(state, 'UNK') AS state, [{_COORDINATES}] AS vector
    FROM ({AIRPORT_DELAY_PROFILE_SQL}) p LEFT JOIN {MASTER} ON iata_code = p.airport),
distances AS (
    SELECT airport, state,
           (SELECT avg(list_distance(p.vector, q.vector)) FROM points q
            WHERE q.state = p.state AND q.airport <> p.airport) AS a,
           (SELECT min(mean) FROM (SELECT avg(list_distance(p.vector, q.vector)) AS mean FROM points q
                                   WHERE q.state <> p.state GROUP BY q.state)) AS b
    FROM points p),
scores AS (
    SELECT airport, state,
           CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS silhouette
    FROM distances)
SELECT *, avg(silhouette) OVER () AS mean_silhouette FROM scores
"""
