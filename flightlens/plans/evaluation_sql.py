"""DuckDB SQL equivalents of the exact (non-approximate) jobs in :mod:`flightlens.plans.evaluation`."""

_CLASSIFICATION_FORECASTS = """(
    SELECT forecaster, (observed_delay > 15)::INT AS label, probability, (probability >= 0.5)::INT AS prediction
    FROM delay_forecasts WHERE forecaster IS NOT NULL AND isfinite(probability) AND isfinite(observed_delay)
)"""

CONFUSION_MATRIX_SQL = f"""
SELECT forecaster, cells.label, cells.prediction, count(probability) AS n
FROM (SELECT DISTINCT forecaster, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction FROM {_CLASSIFICATION_FORECASTS}) cells
LEFT JOIN {_CLASSIFICATION_FORECASTS} USING (forecaster, label, prediction)
GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH counts AS (
    SELECT forecaster, class, count(*) FILTER (label = class) AS support, count(*) FILTER (prediction = class) AS calls,
           count(*) FILTER (label = class AND prediction = class) AS hits
    FROM (SELECT *, unnest([0, 1]) AS class FROM {_CLASSIFICATION_FORECASTS}) GROUP BY forecaster, class),
classes AS (
    SELECT *, hits / greatest(calls, 1) AS precision, hits / greatest(support, 1) AS recall,
           2 * hits / greatest(calls + support, 1) AS f1
    FROM counts)
SELECT forecaster, class::TEXT AS entry, precision, recall, f1, support FROM classes
UNION ALL
SELECT forecaster, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT forecaster, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT forecaster, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY 1
"""

BINARY_METRICS_SQL = f"""
SELECT forecaster, count(*) AS n, avg((label = prediction)::INT) AS accuracy,
       coalesce(avg(label) FILTER (prediction = 1), 0) AS precision,
       coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
       2 * sum(label * prediction) / greatest(sum(label + prediction), 1) AS f1
FROM {_CLASSIFICATION_FORECASTS} GROUP BY forecaster
"""

# Compute ROC-AUC with the Mann-Whitney rank-sum formula, using average ranks for ties.
ROC_AUC_SQL = f"""
SELECT forecaster, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
       (sum(label * mean_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
FROM (SELECT *, rank() OVER (PARTITION BY forecaster ORDER BY probability)
                + (count(*) OVER (PARTITION BY forecaster, probability) - 1) / 2 AS mean_rank
      FROM {_CLASSIFICATION_FORECASTS})
GROUP BY forecaster
"""

AVERAGE_PRECISION_SQL = f"""
SELECT forecaster, count(*) AS n, sum(label)::BIGINT AS n_positive,
       coalesce(avg(precision_here) FILTER (label = 1), 0) AS pr_auc
FROM (SELECT *, avg(label) OVER (PARTITION BY forecaster ORDER BY probability DESC) AS precision_here FROM {_CLASSIFICATION_FORECASTS})
GROUP BY forecaster
"""

BEST_THRESHOLDS_SQL = f"""
SELECT forecaster, probability AS threshold, hits / calls AS precision, hits / greatest(delayed, 1) AS recall,
       2 * hits / (calls + delayed) AS f1
FROM (SELECT *, sum(label) OVER above AS hits, count(*) OVER above AS calls,
             sum(label) OVER (PARTITION BY forecaster) AS delayed
      FROM {_CLASSIFICATION_FORECASTS} WINDOW above AS (PARTITION BY forecaster ORDER BY probability DESC))
QUALIFY row_number() OVER (PARTITION BY forecaster ORDER BY f1 DESC, threshold DESC) = 1
"""

FORECAST_CALIBRATION_SQL = f"""
SELECT forecaster, least(greatest(floor(probability * 10), 0), 9)::INT AS band, count(*) AS n,
       avg(probability) AS mean_probability, avg(label) AS delay_rate
FROM {_CLASSIFICATION_FORECASTS} GROUP BY ALL
"""

OBSERVED_VS_PREDICTED_SQL = """
SELECT forecast_id, forecaster, least(greatest(observed_delay, -50), 180) AS observed, predicted_delay AS predicted,
       min(observed) OVER own AS observed_min, max(observed) OVER own AS observed_max
FROM delay_forecasts WHERE forecaster IS NOT NULL AND isfinite(predicted_delay) AND isfinite(observed_delay)
WINDOW own AS (PARTITION BY forecaster)
"""

REGRESSION_METRICS_SQL = f"""
SELECT forecaster, count(*) AS n, avg(abs(predicted - observed)) AS mae, sqrt(avg((predicted - observed) ^ 2)) AS rmse,
       CASE WHEN n < 2 THEN NULL WHEN count(DISTINCT observed) = 1 THEN (rmse = 0)::INT
            ELSE 1 - rmse ^ 2 / var_pop(observed) END AS r2
FROM ({OBSERVED_VS_PREDICTED_SQL}) GROUP BY forecaster
"""

BEST_FORECASTER_SQL = f"""
(SELECT 'best_by_roc_auc' AS criterion, forecaster, roc_auc AS metric_value, count(*) OVER () AS n_candidates
 FROM ({ROC_AUC_SQL}) WHERE roc_auc IS NOT NULL ORDER BY roc_auc DESC, forecaster LIMIT 1)
UNION ALL
(SELECT 'best_by_rmse', forecaster, rmse, count(*) OVER ()
 FROM ({REGRESSION_METRICS_SQL}) ORDER BY rmse, forecaster LIMIT 1)
"""
