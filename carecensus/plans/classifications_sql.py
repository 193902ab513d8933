"""DuckDB reference queries for the ``classifications`` jobs."""

from carecensus.plans import inputs_sql as sql
from carecensus.plans.loading_sql import TAXONOMY_RECORDS

PHYSICIAN_CLASSIFICATIONS = f"""
SELECT npi, state, classification, first_slot FROM {sql.select_classifications(sql.PHYSICIANS)}"""

CLASSIFICATION_COUNTS = f"SELECT * FROM {sql.select_ranked_counts(sql.select_classifications(sql.PHYSICIANS))}"

DOMESTIC_TOP_CLASSIFICATION = sql.select_top_classification(
    sql.select_classifications(
        f"(SELECT * FROM {sql.PHYSICIANS} WHERE country_code IS NULL)"
    )
)

CLASSIFICATION_ROLLUP = f"""
SELECT ['state_classification', 'state', 'classification', 'total']
           [grouping(state, classification) + 1] AS grain,
       state, classification, count(DISTINCT npi) AS physician_count
FROM {sql.NON_NULL_CLASSIFICATIONS}
GROUP BY CUBE (state, classification)
HAVING physician_count > 0"""

CLASSIFICATION_SUPPLY_BY_STATE = f"""
WITH kept AS (SELECT * FROM {sql.PHYSICIANS} WHERE state IN (SELECT state_code FROM state_names)),
held AS (SELECT * FROM {sql.select_classifications("kept")} WHERE classification IS NOT NULL)
SELECT state, classification, coalesce(holders, 0) AS provider_count,
       (provider_count / in_state) / (national / (SELECT count(*) FROM kept)) AS location_quotient
FROM (SELECT state, count(*) AS in_state FROM kept GROUP BY ALL)
CROSS JOIN (SELECT classification, count(*) AS national FROM held GROUP BY ALL)
LEFT JOIN (SELECT state, classification, count(*) AS holders FROM held GROUP BY ALL)
    USING (state, classification)"""

CLASSIFICATION_PAIRS = f"""
WITH held AS (SELECT npi, classification, count(*) OVER (PARTITION BY classification) AS holders
              FROM {sql.NON_NULL_CLASSIFICATIONS})
SELECT a.classification AS classification_a, b.classification AS classification_b,
       count(*) AS pair_count,
       count(*) * (SELECT count(DISTINCT npi) FROM held) / max(a.holders * b.holders) AS lift
FROM held AS a JOIN held AS b ON a.npi = b.npi AND a.classification < b.classification
GROUP BY 1, 2"""

TAXONOMY_RELEASE_IMPACT = f"""
SELECT classification, count(was.npi) AS old_count, count(now.npi) AS new_count,
       count(*) - count(was.npi) AS gained, count(*) - count(now.npi) AS lost
FROM {sql.select_classifications(sql.PHYSICIANS)} AS was
FULL JOIN {sql.select_classifications(sql.PHYSICIANS, TAXONOMY_RECORDS)} AS now USING (npi, classification)
WHERE classification IS NOT NULL
GROUP BY classification"""
