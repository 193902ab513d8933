"""DuckDB SQL equivalents of the ``quality`` jobs."""

from carecensus.plans import inputs_sql as sql
from carecensus.plans.lifecycle_sql import LIFECYCLE_DATES
from carecensus.schema import PROVIDER_COLUMNS


def _normalize_letters(column: str) -> str:
    return f"upper(regexp_replace({column}, '[^A-Za-z]', '', 'g'))"


REGISTRY_VALIDATION = f"""
WITH dated AS ({LIFECYCLE_DATES})
SELECT npi, 'bad_npi' AS rule_name FROM providers WHERE NOT regexp_full_match(npi, '[0-9]{{10}}')
UNION
SELECT npi, 'bad_date' FROM dated WHERE malformed_dates > 0
UNION
SELECT npi, 'slot_gap' FROM providers WHERE list_count({sql.CODES}) > len({sql.LEADING_CODES})
UNION
SELECT npi, 'unknown_code' FROM (SELECT npi, unnest({sql.CODES}) AS code FROM providers)
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM taxonomy)
UNION
SELECT npi, 'unlisted_state' FROM providers
WHERE coalesce(country_code, 'US') = 'US'
  AND state IS NOT NULL AND state NOT IN (SELECT state_code FROM state_names)
UNION
SELECT npi, 'deactivated_before_enumeration' FROM dated WHERE deactivation_date < enumeration_date
UNION
SELECT npi, 'reactivated_without_deactivation' FROM dated
WHERE reactivation_date IS NOT NULL AND deactivation_date IS NULL"""

UNKNOWN_TAXONOMY_CODES = f"""
SELECT code, count(DISTINCT npi) AS provider_count,
       count(DISTINCT npi) FILTER ({sql.IS_PHYSICIAN} AND list_contains({sql.LEADING_CODES}, code))
           AS blocking_physicians
FROM (SELECT *, unnest({sql.CODES}) AS code FROM providers)
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM taxonomy)
GROUP BY code"""

REGISTRY_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name,
           coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
           coalesce(sum(n) FILTER (v = ''), 0)::BIGINT AS empty_count,
           count(v) AS distinct_count, max(length(v))::INTEGER AS max_length,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT {column} AS v, count(*) AS n FROM providers GROUP BY ALL)"""
    for column in PROVIDER_COLUMNS
)

STATE_STANDARDIZATION = f"""
SELECT state, min(state_code) AS state_code, provider_count
FROM (SELECT state, count(*) AS provider_count FROM providers
      WHERE state IS NOT NULL AND coalesce(country_code, 'US') = 'US' GROUP BY state)
LEFT JOIN (SELECT state_code, unnest([state_code, state_name, state_code || state_name,
                                      state_name || state_code]) AS form
           FROM state_names) ON nullif({_normalize_letters("state")}, '') = {_normalize_letters("form")}
GROUP BY ALL"""
