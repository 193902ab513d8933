"""DuckDB reference queries for the ``cohorts`` jobs."""

from carecensus.plans import inputs_sql as sql


def _count_codes_where(condition: str) -> str:
    matching_codes = (
        f"(SELECT coalesce(list(code), []) FROM taxonomy WHERE {condition})"
    )
    return f"len(list_intersect(list_distinct({sql.CODES}), {matching_codes}))"


_PHYSICIAN_CODE_COUNT = _count_codes_where("category = 'Physicians'")
_PSYCHOLOGIST_CODE_COUNT = _count_codes_where("classification = 'Psychologist'")

PHYSICIAN_COHORT = f"""
SELECT npi, {sql.ADDRESS}, {sql.IS_PSYCHOLOGIST} AS also_psychologist FROM {sql.PHYSICIANS}"""

PSYCHOLOGISTS_BY_STATE = f"""
SELECT state, count(*) AS provider_count FROM providers WHERE {sql.IS_PSYCHOLOGIST} GROUP BY ALL"""

COHORT_BY_CLASSIFICATION = f"""
SELECT * FROM (SELECT npi, state, {_PSYCHOLOGIST_CODE_COUNT}::INTEGER AS matching_codes FROM providers)
WHERE matching_codes > 0"""

COHORT_RULE_COMPARISON = f"""
SELECT cohort, state,
       count(*) FILTER (by_prefix AND by_taxonomy) AS both_rules,
       count(*) FILTER (by_prefix AND NOT by_taxonomy) AS prefix_only,
       count(*) FILTER (by_taxonomy AND NOT by_prefix) AS taxonomy_only
FROM (SELECT 'physician' AS cohort, state, {sql.IS_PHYSICIAN} AS by_prefix,
             {_PHYSICIAN_CODE_COUNT} > 0 AS by_taxonomy
      FROM providers
      UNION ALL
      SELECT 'psychologist', state, {sql.IS_PSYCHOLOGIST}, {_PSYCHOLOGIST_CODE_COUNT} > 0 FROM providers)
WHERE by_prefix OR by_taxonomy
GROUP BY ALL"""

PSYCHOLOGIST_COLOCATION = f"""
SELECT state, count(*) AS psychologists, count(*) FILTER (shares) AS colocated,
       colocated / psychologists AS colocated_share
FROM (SELECT state, address_line1 IS NOT NULL AND EXISTS (
                 SELECT 1 FROM {sql.PHYSICIANS} AS other
                 WHERE other.npi <> own.npi AND {sql.same_address("own", "other")}) AS shares
      FROM providers AS own WHERE {sql.IS_PSYCHOLOGIST})
GROUP BY state"""
