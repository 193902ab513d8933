"""DuckDB SQL queries that reproduce the final results of the ``streams`` jobs."""

from carecensus.plans import inputs_sql as sql
from carecensus.plans.loading_sql import REGISTRY_RECORDS

STREAM_REGISTRY_INGEST = f"""
SELECT file_name, count(loaded.line_no) AS loaded_lines,
       count(*) FILTER (line_no <> 1 AND line_text <> '') - loaded_lines AS rejected_lines,
       count(*) FILTER (line_no <> 1 AND line_text = '') AS empty_lines
FROM registry_lines LEFT JOIN {REGISTRY_RECORDS} AS loaded USING (file_name, line_no)
GROUP BY file_name"""

STREAM_PSYCHOLOGISTS_BY_STATE = f"""
SELECT state, count(*) AS provider_count,
       row_number() OVER (ORDER BY count(*) DESC, state NULLS LAST) = 1 AS is_top
FROM {sql.CURRENT_RECORDS} WHERE {sql.IS_PSYCHOLOGIST} GROUP BY state"""

STREAM_TOP_CLASSIFICATION = sql.select_top_classification(
    sql.select_classifications(sql.CURRENT_PHYSICIANS)
)
STREAM_PRACTICE_SIZE_DISTRIBUTION = sql.select_size_distribution(sql.CURRENT_PHYSICIANS)
STREAM_DAILY_ACTIVE_PHYSICIANS = sql.select_daily_active(
    sql.CURRENT_PHYSICIANS, "2017-10-31"
)

STREAM_UPDATE_WINDOWS = f"""
SELECT changed_at::DATE - days::INTEGER AS window_start, state, count(*) AS update_count,
       count(*) FILTER ({sql.IS_PHYSICIAN}) AS physician_updates,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_updates
FROM (SELECT DISTINCT * FROM provider_updates), range(7) AS back(days)
GROUP BY ALL"""

STREAM_DEACTIVATED_UPDATE_ALERTS = f"""
SELECT DISTINCT update_id, npi, state, reported_date
FROM provider_updates JOIN {sql.CLEANED_REPORT} USING (npi)
WHERE reported_date IS NOT NULL
  AND NOT coalesce({sql.parse_date("deactivation_date")} >= reported_date, false)
  AND NOT coalesce({sql.parse_date("reactivation_date")} >= reported_date, false)"""
