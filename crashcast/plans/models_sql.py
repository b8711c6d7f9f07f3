"""DuckDB SQL equivalents of the queries in `models`."""

from crashcast.plans.common_sql import ZIP_SERIES, parse_date_sql
from crashcast.plans.defaults import CUTOFF, MODEL_CUTOFF


def _latest_models_sql(keys: str) -> str:
    return f"""(SELECT * FROM saved_models
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY saved_at DESC, model_id DESC) = 1)"""


def _seasonality_sql(beta_col: str, period: float) -> str:
    angle = f"2 * pi() * i * (ds - DATE '1970-01-01') / {period}"
    term = f"{beta_col}[2 * i - 1] * sin({angle}) + {beta_col}[2 * i] * cos({angle})"
    return f"y_scale * coalesce(list_sum([{term} FOR i IN range(1, len({beta_col}) // 2 + 1)]), 0)"


def forecast_sql(source_sql: str) -> str:
    """Build a subquery that adds the forecast and its components to a query returning model columns and `ds`."""
    return f"""(
        SELECT *, trend + weekly + yearly AS yhat,
               yhat - 1.2815515655446004 * sd AS yhat_lower, yhat + 1.2815515655446004 * sd AS yhat_upper
        FROM (
            SELECT *,
                y_scale * (m + k * t + coalesce(list_sum(
                    [delta[j] * greatest(t - changepoints[j], 0) FOR j IN range(1, len(delta) + 1)]), 0)) AS trend,
                {_seasonality_sql("beta_weekly", 7)} AS weekly, {_seasonality_sql("beta_yearly", 365.25)} AS yearly,
                y_scale * sqrt(pow(sigma, 2) + 2 * len(delta) * pow(coalesce(list_avg([abs(d) FOR d IN delta]), 0), 2)
                    * pow(greatest(t - 1, 0), 3) / 3) AS sd
            FROM (SELECT *, (ds - t0) / span_days AS t FROM ({source_sql}))))"""


NEWEST_MODELS = _latest_models_sql("zip_code")
STANDING_MODELS = _latest_models_sql("zip_code, cutoff")
MODEL_DAYS = f"SELECT *, unnest(list_append(history_dates, history_dates[-1] + 1)) AS ds FROM {NEWEST_MODELS}"

PARSED_REQUESTS = f"""(
    SELECT *, {parse_date_sql("text")} AS ds FROM (
        SELECT request_id, received_at, zip_code,
               CASE WHEN json_type(doc, '$.feature_1') = 'VARCHAR'
                    THEN json_extract_string(doc, '$.feature_1') END AS text
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM score_requests)))"""

STORED_MODELS = f"SELECT * FROM {STANDING_MODELS} WHERE cutoff = DATE '{MODEL_CUTOFF}'"

PUBLISHED_FORECASTS = f"""
    SELECT zip_code, cutoff, ds, yhat, yhat_lower, yhat_upper
    FROM {forecast_sql(f"SELECT *, history_dates[-1] + 1 AS ds FROM ({STORED_MODELS})")}"""

HISTORY_FORECASTS = f"""
    SELECT zip_code, ds, ds > history_dates[-1] AS is_future, yhat, yhat_lower, yhat_upper FROM {forecast_sql(MODEL_DAYS)}"""

FORECAST_COMPONENTS = (
    f"SELECT zip_code, ds, trend, weekly, yearly, yhat FROM {forecast_sql(MODEL_DAYS)}"
)

_REQUESTS_WITH_LATEST_MODEL = f"""
    SELECT request_id, text, ds, newest.* FROM (SELECT DISTINCT * FROM {PARSED_REQUESTS}) r
    LEFT JOIN {NEWEST_MODELS} newest ON newest.zip_code = r.zip_code AND ds IS NOT NULL"""

SCORING_RESPONSES = f"""
    SELECT request_id,
           CASE WHEN text IS NULL THEN 'bad_request' WHEN ds IS NULL THEN 'bad_date'
                WHEN model_id IS NULL THEN 'no_model' ELSE 'ok' END AS status,
           ds, model_id, yhat, yhat_lower, yhat_upper
    FROM {forecast_sql(_REQUESTS_WITH_LATEST_MODEL)}"""

_REQUESTS_WITH_AS_OF_MODEL = f"""
    SELECT request_id, ds, saved_models.* FROM (
        SELECT request_id, ds, model_id FROM {PARSED_REQUESTS} r
        LEFT JOIN saved_models s ON s.zip_code = r.zip_code AND saved_at <= received_at WHERE ds IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY saved_at DESC, model_id DESC) = 1) chosen
    LEFT JOIN saved_models ON saved_models.model_id = chosen.model_id"""

SCORING_RESPONSES_AS_OF_ARRIVAL = f"""
    SELECT request_id, ds, model_id, yhat, yhat_lower, yhat_upper FROM {forecast_sql(_REQUESTS_WITH_AS_OF_MODEL)}"""

RETRAINING_QUEUE = f"""
    SELECT zip_code, count(DISTINCT request_id) AS requests, max(received_at) AS last_received_at, model_id,
           DATE '{CUTOFF}' - max(history_dates[-1]) AS days_behind,
           CASE WHEN model_id IS NULL THEN 'no_model' WHEN days_behind > 31 THEN 'stale' ELSE 'fresh' END AS status
    FROM {PARSED_REQUESTS} LEFT JOIN {NEWEST_MODELS} USING (zip_code)
    WHERE zip_code IS NOT NULL AND ds IS NOT NULL GROUP BY zip_code, model_id"""

_LAST_SHARED_DAYS = f"""
    SELECT * FROM ({MODEL_DAYS}) JOIN {ZIP_SERIES} USING (zip_code, ds)
    QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY ds DESC) <= 60"""

MODEL_RESIDUALS = f"""
    SELECT zip_code, ds, y, yhat, yhat_lower, yhat_upper, yhat - y AS diff FROM {forecast_sql(_LAST_SHARED_DAYS)}"""

MODEL_DRIFT = f"""
    WITH pairs AS (
        SELECT zip_code AS zip, cutoff AS later, lag(cutoff) OVER (PARTITION BY zip_code ORDER BY cutoff) AS earlier
        FROM {STANDING_MODELS}),
    days AS (SELECT *, later + unnest(range(1, 29))::INT AS ds FROM pairs WHERE earlier IS NOT NULL),
    changes AS (
        SELECT zip, later, earlier, ds, max(yhat) - min(yhat) AS change
        FROM {forecast_sql(f"SELECT * FROM days JOIN {STANDING_MODELS} ON zip_code = zip AND cutoff IN (earlier, later)")}
        GROUP BY ALL)
    SELECT zip AS zip_code, later AS cutoff, earlier AS previous_cutoff,
           avg(change) AS mean_abs_change, max(change) AS max_abs_change
    FROM changes GROUP BY ALL"""

_CANDIDATE_DAYS = f"""
    SELECT * FROM {STANDING_MODELS} JOIN {ZIP_SERIES} USING (zip_code)
    WHERE cutoff <= DATE '{MODEL_CUTOFF}' AND ds > DATE '{MODEL_CUTOFF}' AND ds <= DATE '{CUTOFF}'"""

BEST_MODELS = f"""
    SELECT zip_code, model_id, cutoff, avg(abs(yhat - y) ORDER BY ds) AS mae,
           count(*) OVER (PARTITION BY zip_code) AS candidates, count(*) AS test_days
    FROM {forecast_sql(_CANDIDATE_DAYS)} GROUP BY zip_code, model_id, cutoff
    QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY mae, cutoff DESC) = 1"""
