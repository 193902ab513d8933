"""DuckDB SQL equivalents of the ``reports`` jobs."""

from datetime import date, timedelta

from carecensus.plans import inputs_sql as sql
from carecensus.plans.loading_sql import REGISTRY_RECORDS, TAXONOMY_RECORDS


def _select_top_psychologist_state(providers: str) -> str:
    return f"""
        SELECT state, count(*) AS provider_count FROM {providers} WHERE {sql.IS_PSYCHOLOGIST}
        GROUP BY state ORDER BY provider_count DESC, state NULLS LAST LIMIT 1"""


def _select_three_physician_practice_count(physicians: str) -> str:
    return f"""
        SELECT count(*) AS practice_count FROM {sql.select_practices(physicians)}
        WHERE practice_size = 3"""


def _select_report_metrics(providers: str, taxonomy: str) -> str:
    return f"""
        WITH registry AS MATERIALIZED (SELECT * FROM {providers}),
        physicians AS MATERIALIZED (SELECT * FROM registry WHERE {sql.IS_PHYSICIAN})
        SELECT 'most_psychologists' AS report, state, 'provider_count' AS label,
               provider_count AS value
        FROM ({_select_top_psychologist_state("registry")})
        UNION ALL
        SELECT 'practices_with_3_physicians', NULL, 'practice_count', practice_count
        FROM ({_select_three_physician_practice_count("physicians")})
        UNION ALL
        SELECT 'top_classifications_per_state', state, classification, provider_count
        FROM ({sql.select_top_classification(sql.select_classifications("physicians", taxonomy))})
        WHERE state IS NOT NULL
        UNION ALL
        SELECT 'dist', state, unnest(['sole', 'small', 'medium', 'large']),
               unnest([sole, small, medium, large])
        FROM ({sql.select_size_distribution("physicians")})
        UNION ALL
        SELECT 'practices_over_time', state, day::VARCHAR, active_count
        FROM ({sql.select_daily_active("physicians")})"""


TOP_PSYCHOLOGIST_STATE = _select_top_psychologist_state("providers")
PRACTICES_WITH_THREE_PHYSICIANS = _select_three_physician_practice_count(sql.PHYSICIANS)
TOP_CLASSIFICATION_BY_STATE = sql.select_top_classification(
    sql.select_classifications(sql.PHYSICIANS)
)
PRACTICE_SIZE_DISTRIBUTION = sql.select_size_distribution(sql.PHYSICIANS)
DAILY_ACTIVE_PHYSICIANS = sql.select_daily_active(sql.PHYSICIANS)

REPORT_BATCH = _select_report_metrics("providers", "taxonomy")

# Each record counts as a separate provider, so replace the NPI with a surrogate key built from
# the line number and file name.
REPORT_BATCH_FROM_CSV = _select_report_metrics(
    f"(SELECT * REPLACE (line_no || ':' || file_name AS npi) FROM {REGISTRY_RECORDS})",
    TAXONOMY_RECORDS,
)

_DAY_COLUMNS = ", ".join(
    f"max(active_count) FILTER (day = DATE '{day}') AS \"{day}\""
    for day in (date(2017, 3, 1) + timedelta(offset) for offset in range(62))
)

DAILY_WIDE_REPORT = (
    f"SELECT state, {_DAY_COLUMNS} FROM ({DAILY_ACTIVE_PHYSICIANS}) GROUP BY state"
)

REPORT_SERIES = f"""
SELECT 'breakdown' AS report, state, unnest([0, 1, 2, 3]) AS point_no,
       unnest(['sole', 'small', 'medium', 'large']) AS label,
       unnest([sole, small, medium, large]) AS value
FROM ({PRACTICE_SIZE_DISTRIBUTION})
UNION ALL
SELECT 'daily', state, (day - DATE '2017-03-01')::INTEGER, day::VARCHAR, active_count
FROM ({DAILY_ACTIVE_PHYSICIANS})"""
