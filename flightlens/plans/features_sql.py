"""DuckDB SQL equivalents of the jobs in :mod:`flightlens.plans.features`."""

from collections.abc import Sequence

from flightlens.columns import (
    CATEGORICAL_PREDICTORS,
    FLIGHT_MEASURES,
    NUMERIC_PREDICTORS,
    ROUTE_COLUMNS,
)
from flightlens.plans.shared_sql import (
    MODELING,
    PREPARED,
    with_flight_date,
    prepare_sql,
)

_DEDUPLICATED_SCHEDULE = "(SELECT DISTINCT ON (schedule_id) * FROM flight_schedule)"

TOP_CATEGORIES_SQL = f"""
SELECT column_name, code, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code)::INT AS place,
       count(*) / (SELECT count(*) FROM {MODELING}) AS share
FROM {MODELING} UNPIVOT (code FOR column_name IN (origin_airport, destination_airport))
GROUP BY column_name, code QUALIFY place <= 45
"""


def _all_not_null(columns: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def _pool_rare_codes(name: str) -> str:
    top_codes_sql = (
        f"SELECT code FROM ({TOP_CATEGORIES_SQL}) WHERE column_name = '{name}'"
    )
    return f"CASE WHEN {name} IN ({top_codes_sql}) THEN {name} ELSE '__OTHER__' END AS {name}"


def _unpivot_codes(relation: str, columns: Sequence[str]) -> str:
    return f"{relation} UNPIVOT INCLUDE NULLS (code FOR column_name IN ({', '.join(columns)}))"


def _assign_slots(relation: str, columns: Sequence[str]) -> str:
    """Build a subquery that maps each ``code`` in the given columns to its one-hot index (``slot``)."""
    return f"""(
        SELECT column_name, code,
               least(row_number() OVER (PARTITION BY column_name ORDER BY is_rare, code NULLS LAST) - 1, 64) AS slot
        FROM (
            SELECT column_name, code,
                   row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code NULLS LAST) > 64 AS is_rare
            FROM {_unpivot_codes(relation, columns)} GROUP BY column_name, code)
    )"""


def _code_shares(relation: str) -> str:
    return f"""(
        SELECT column_name, code, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
        FROM {_unpivot_codes(relation, ["airline", *ROUTE_COLUMNS])} GROUP BY column_name, code
    )"""


def _standardize(name: str, train_relation: str) -> str:
    stddev_expr = (
        f"CASE WHEN min({name}) < max({name}) THEN stddev_pop({name}) ELSE 1 END"
    )
    return f"({name} - (SELECT avg({name}) FROM {train_relation})) / (SELECT {stddev_expr} FROM {train_relation})"


_PREDICTORS = ", ".join(
    [
        *NUMERIC_PREDICTORS,
        "airline",
        *map(_pool_rare_codes, ROUTE_COLUMNS),
        "origin_state",
        "destination_state",
    ]
)

FEATURE_TABLE_SQL = f"""
SELECT flight_id, {_PREDICTORS}, label, least(greatest(departure_delay, -50), 180) AS target
FROM {PREPARED} WHERE {_all_not_null(NUMERIC_PREDICTORS)}
"""

SCHEDULE_FEATURES_SQL = f"""
SELECT schedule_id, {_PREDICTORS} FROM {prepare_sql(with_flight_date(_DEDUPLICATED_SCHEDULE))} WHERE {_all_not_null(NUMERIC_PREDICTORS)}
"""

SCHEDULE_DRIFT_SQL = f"""
SELECT p.column_name, count(*) FILTER (f.share IS NULL) AS n_unseen_codes,
       coalesce(sum(p.share) FILTER (f.share IS NULL), 0) AS unseen_share,
       sum(greatest(p.share - coalesce(f.share, 0), 0)) AS shift
FROM {_code_shares(_DEDUPLICATED_SCHEDULE)} p
LEFT JOIN {_code_shares(MODELING)} f ON f.column_name = p.column_name AND f.code IS NOT DISTINCT FROM p.code
GROUP BY p.column_name
"""

FLIGHT_MEASURES_SQL = f"""
SELECT flight_id, {", ".join(FLIGHT_MEASURES)} FROM {PREPARED} WHERE {_all_not_null(FLIGHT_MEASURES)}
"""

STANDARDIZE_MEASURES_SQL = f"""
WITH measures AS MATERIALIZED ({FLIGHT_MEASURES_SQL})
SELECT flight_id, {", ".join(f"{_standardize(name, 'measures')} AS z_{name}" for name in FLIGHT_MEASURES)} FROM measures
"""

ONE_HOT_CAPPED_SQL = f"""
WITH slots AS MATERIALIZED {_assign_slots(MODELING, ["airline", *ROUTE_COLUMNS])}
SELECT schedule_id,
       (max(slot) FILTER (p.column_name = 'airline'))::INT AS airline_slot,
       (max(slot) FILTER (p.column_name = 'origin_airport'))::INT AS origin_slot,
       (max(slot) FILTER (p.column_name = 'destination_airport'))::INT AS destination_slot,
       (SELECT count(DISTINCT (column_name, slot)) FROM slots)::INT AS width
FROM {_unpivot_codes(_DEDUPLICATED_SCHEDULE, ["airline", *ROUTE_COLUMNS])} p
LEFT JOIN slots s ON s.column_name = p.column_name AND s.code IS NOT DISTINCT FROM p.code
GROUP BY schedule_id
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH fitted AS MATERIALIZED ({FEATURE_TABLE_SQL}),
planned AS MATERIALIZED ({SCHEDULE_FEATURES_SQL}),
positions AS MATERIALIZED (
    SELECT column_name, code,
           18 + dense_rank() OVER (ORDER BY list_position({list(CATEGORICAL_PREDICTORS)}, column_name), slot) AS place
    FROM {_assign_slots("fitted", CATEGORICAL_PREDICTORS)}),
hot AS (
    SELECT schedule_id, list(place::INT ORDER BY place) AS hot_slots
    FROM {_unpivot_codes("planned", CATEGORICAL_PREDICTORS)} p
    JOIN positions s ON s.column_name = p.column_name AND s.code IS NOT DISTINCT FROM p.code
    GROUP BY schedule_id)
SELECT schedule_id, [{", ".join(_standardize(name, "fitted") for name in NUMERIC_PREDICTORS)}] AS scaled,
       coalesce(hot_slots, []) AS hot_slots, (SELECT coalesce(max(place), 18) + 1 FROM positions)::INT AS width
FROM planned LEFT JOIN hot USING (schedule_id)
"""
