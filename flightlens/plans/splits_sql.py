"""DuckDB SQL for the one job in :mod:`flightlens.plans.splits` that does not depend on random sampling."""

from flightlens.plans.shared_sql import HAS_CALENDAR, MODELING

CLASS_WEIGHTS_SQL = f"""
WITH sizes AS (
    SELECT label, count(*) AS size, sum(count(*)) OVER () AS n FROM {MODELING} WHERE {HAS_CALENDAR} GROUP BY label),
quotas AS (SELECT *, (n + 4) // 5 AS held, held * size // n AS quota, held * size % n AS remainder FROM sizes),
training AS (
    SELECT label, (size - quota - (row_number() OVER (ORDER BY remainder DESC, label)
                                   <= held - sum(quota) OVER ())::INT)::BIGINT AS n_train
    FROM quotas)
SELECT label, n_train, sum(n_train) OVER () / (count(*) OVER () * n_train) AS row_weight,
       greatest(1, sum(n_train * (1 - label)) OVER () / greatest(1, sum(n_train * label) OVER ())) AS positive_weight
FROM training WHERE n_train > 0
"""
