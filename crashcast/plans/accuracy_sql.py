"""DuckDB reference queries for `accuracy`."""

from crashcast.plans.common_sql import CURRENT_FORECASTS, ZIP_ACTUALS
from crashcast.plans.defaults import CALIBRATION_END, CUTOFF

FORECASTS_WITH_ACTUALS = f"""
    SELECT f.*, coalesce(a.crashes, 0) AS actual
    FROM {CURRENT_FORECASTS} f LEFT JOIN {ZIP_ACTUALS} a USING (zip_code, ds)"""

MERGED_FORECASTS = """
    SELECT zip_code, ds, cutoff, yhat, yhat_lower, yhat_upper FROM (
        SELECT * FROM zip_predictions
        QUALIFY row_number() OVER (PARTITION BY zip_code, cutoff ORDER BY published_at DESC, publish_id DESC) = 1)
    QUALIFY row_number() OVER (PARTITION BY zip_code, ds ORDER BY cutoff DESC) = 1"""

MONTHLY_ACCURACY = f"""
    SELECT f.zip_code, date_trunc('month', f.ds)::DATE AS month, count(*) AS days, sum(actual)::BIGINT AS actual_total,
           avg(abs(actual - yhat)) AS mae, sqrt(avg(pow(actual - yhat, 2))) AS rmse,
           avg((actual BETWEEN yhat_lower AND yhat_upper)::INT) AS coverage,
           avg(abs(actual - coalesce(w.crashes, 0))) AS naive_mae
    FROM ({FORECASTS_WITH_ACTUALS}) f LEFT JOIN {ZIP_ACTUALS} w ON w.zip_code = f.zip_code AND w.ds = f.ds - 7
    GROUP BY 1, 2"""

BREACH_RUNS = f"""
    WITH days AS (
        SELECT *, CASE WHEN actual > yhat_upper THEN 'above' WHEN actual < yhat_lower THEN 'below' END AS direction
        FROM ({FORECASTS_WITH_ACTUALS})),
    starts AS (
        SELECT *, (lag(ds) OVER w = ds - 1 AND lag(direction) OVER w = direction) IS NOT TRUE AS opens
        FROM days WINDOW w AS (PARTITION BY zip_code ORDER BY ds)),
    runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY zip_code ORDER BY ds) AS run FROM starts)
    SELECT zip_code, min(ds) AS start_ds, max(ds) AS end_ds, direction, count(*) AS days,
           sum(actual)::BIGINT AS actual_total,
           max(CASE WHEN direction = 'above' THEN actual - yhat_upper ELSE yhat_lower - actual END) AS worst_excess
    FROM runs WHERE direction IS NOT NULL GROUP BY zip_code, direction, run"""

CALIBRATED_INTERVALS = f"""
    WITH days AS (SELECT *, abs(actual - yhat) AS miss FROM ({FORECASTS_WITH_ACTUALS})),
    past AS (
        SELECT zip_code, count(*) AS n, list(miss ORDER BY miss)[(4 * (count(*) + 1) + 4) // 5] AS half_width
        FROM days WHERE ds <= DATE '{CALIBRATION_END}' GROUP BY zip_code)
    SELECT zip_code, ds, coalesce(n, 0) AS past_days, half_width, yhat,
           yhat - half_width AS yhat_lower, yhat + half_width AS yhat_upper, miss <= half_width AS covered
    FROM days LEFT JOIN past USING (zip_code) WHERE ds > DATE '{CALIBRATION_END}'"""

RECONCILED_FORECASTS = f"""
    SELECT zip_code, ds, yhat, city_yhat,
           city_yhat * greatest(yhat, 0) / nullif(sum(greatest(yhat, 0)) OVER (PARTITION BY ds), 0) AS reconciled
    FROM {CURRENT_FORECASTS} LEFT JOIN (SELECT ds, avg(yhat) AS city_yhat FROM predictions GROUP BY ds) USING (ds)"""

MISSING_FORECASTS = f"""
    WITH calendar AS (
        SELECT zip_code, unnest(generate_series(min(ds), DATE '{CUTOFF}', INTERVAL 1 DAY))::DATE AS ds
        FROM zip_predictions GROUP BY zip_code),
    missing AS (
        SELECT *, ds - (row_number() OVER (PARTITION BY zip_code ORDER BY ds))::INT AS run
        FROM calendar ANTI JOIN zip_predictions USING (zip_code, ds))
    SELECT zip_code, min(ds) AS start_date, max(ds) AS end_date, count(*) AS days
    FROM missing GROUP BY zip_code, run"""
