"""DuckDB reference queries for the ``history`` jobs."""

from carecensus.plans import inputs_sql as sql
from carecensus.schema import REPORTED_COLUMNS


def _reported_values_sql(table_alias: str) -> str:
    return f"[{', '.join(f'{table_alias}.{column}' for column in REPORTED_COLUMNS)}]"


REGISTRY_UPSERT = (
    f"SELECT {sql.RECORD}, update_id AS last_update_id FROM {sql.CURRENT_RECORDS}"
)

REGISTRY_AS_OF = f"""
SELECT {sql.RECORD}
FROM (SELECT * FROM providers
      UNION ALL BY NAME
      SELECT * FROM provider_updates WHERE greatest(changed_at, received_at) < DATE '2017-11-01')
QUALIFY row_number() OVER (PARTITION BY npi
                           ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1"""

DAILY_SERIES_REVISIONS = f"""
SELECT state, day, coalesce(was.active_count, 0) AS reported_count,
       coalesce(now.active_count, 0) AS revised_count, revised_count - reported_count AS revision
FROM ({sql.select_daily_active(sql.PHYSICIANS)}) AS was
FULL JOIN ({sql.select_daily_active(sql.CURRENT_PHYSICIANS)}) AS now USING (state, day)"""

PRACTICE_SIZES_REFRESH = f"""
SELECT {sql.ADDRESS}, count(*) FILTER (NOT is_current) AS old_size,
       count(*) FILTER (is_current) AS new_size
FROM (SELECT {sql.ADDRESS}, false AS is_current FROM {sql.PHYSICIANS}
      UNION ALL
      SELECT {sql.ADDRESS}, true FROM {sql.CURRENT_PHYSICIANS})
GROUP BY ALL HAVING old_size <> new_size"""

REGISTRY_CHANGE_LOG = f"""
SELECT * FROM (
    SELECT now.npi, unnest({list(REPORTED_COLUMNS)}) AS column_name,
           unnest({_reported_values_sql("was")}) AS old_value, unnest({_reported_values_sql("now")}) AS new_value,
           was.npi IS NULL AS is_new
    FROM {sql.CURRENT_RECORDS} AS now LEFT JOIN providers AS was ON was.npi = now.npi)
WHERE old_value IS DISTINCT FROM new_value"""

PROVIDER_ADDRESS_HISTORY = f"""
WITH versions AS (SELECT * FROM {sql.VERSIONS})
SELECT npi, row_number() OVER runs::INTEGER AS run_no, {sql.ADDRESS},
       changed_at AS valid_from, lead(changed_at) OVER runs AS valid_to
FROM versions AS this
ANTI JOIN versions AS earlier
    ON earlier.npi = this.npi AND earlier.n = this.n - 1 AND {sql.same_address("earlier", "this")}
WINDOW runs AS (PARTITION BY npi ORDER BY n)"""

# Deactivations with the same next reactivation, or with none, are merged into one inactive period.
INACTIVE_SPELLS = f"""
WITH dates AS (
    SELECT DISTINCT npi, {sql.parse_date("deactivation_date")} AS stopped,
                    {sql.parse_date("reactivation_date")} AS resumed
    FROM {sql.VERSIONS})
SELECT npi, row_number() OVER (PARTITION BY npi ORDER BY min(stopped))::INTEGER AS spell_no,
       min(stopped) AS start_date, end_date
FROM (SELECT a.npi, a.stopped, min(b.resumed) AS end_date
      FROM dates AS a LEFT JOIN dates AS b ON a.npi = b.npi AND b.resumed >= a.stopped
      WHERE a.stopped IS NOT NULL GROUP BY ALL)
GROUP BY npi, end_date"""

PHYSICIAN_STATE_MOVES = f"""
WITH versions AS (SELECT * FROM {sql.VERSIONS} WHERE {sql.IS_PHYSICIAN})
SELECT a.state AS from_state, b.state AS to_state, count(*) AS move_count,
       count(DISTINCT a.npi) AS physician_count
FROM versions AS a JOIN versions AS b ON a.npi = b.npi AND b.n = a.n + 1 AND a.state <> b.state
GROUP BY ALL"""
