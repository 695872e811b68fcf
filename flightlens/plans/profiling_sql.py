"""DuckDB SQL equivalents of the exact (non-approximate) jobs in :mod:`flightlens.plans.profiling`."""

from flightlens.plans.shared_sql import ENRICHED

# Unpivot the enriched flights to one row per cell so the queries below do not have to list the columns.
_CELLS = f"""(
    SELECT column_name, cell.is_text, CASE WHEN cell.is_text THEN cell.content END AS word,
           CASE WHEN NOT cell.is_text AND cell.content NOT LIKE '%nan'
                THEN try_cast(cell.content AS DOUBLE) END AS number
    FROM (SELECT {{'is_text': typeof(COLUMNS(*)) = 'VARCHAR', 'content': COLUMNS(*)::TEXT}} AS '\\0'
          FROM (SELECT * EXCLUDE (flight_id, flight_date, dep_hour, label) FROM {ENRICHED}))
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)"""

PROFILE_REPORT_SQL = f"""
WITH cells AS {_CELLS},
summary AS (
    SELECT column_name, count(word) + count(number) AS n, (count(*) - n) / count(*) AS missing_rate,
           avg(number) AS mean, stddev_samp(number) AS std, min(number) AS min_value,
           quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50, quantile_cont(number, 0.75) AS p75,
           max(number) AS max_value, CASE WHEN bool_or(is_text) THEN count(DISTINCT word) END AS n_distinct
    FROM cells GROUP BY column_name),
modes AS (
    SELECT column_name, word AS top_value, count(*) AS top_count
    FROM cells WHERE word IS NOT NULL GROUP BY column_name, word
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, word) = 1)
SELECT * FROM summary LEFT JOIN modes USING (column_name)
"""

TOP_MISSING_COLUMNS_SQL = f"""
SELECT column_name, missing_rate, row_number() OVER (ORDER BY missing_rate DESC, column_name)::INT AS place
FROM ({PROFILE_REPORT_SQL}) QUALIFY place <= 25
"""
