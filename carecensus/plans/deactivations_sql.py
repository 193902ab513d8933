"""DuckDB reference queries for the ``deactivations`` jobs."""

from carecensus.plans import inputs_sql as sql

_REGISTRY_DEACTIVATION_DATE = sql.parse_date("p.deactivation_date")

MATCHED_DEACTIVATIONS = """
SELECT npi, d.deactivation_date AS reported_date, p.deactivation_date AS registry_date, state
FROM deactivations AS d JOIN providers AS p USING (npi)"""

DEACTIVATION_RECONCILIATION = f"""
SELECT r.*, {_REGISTRY_DEACTIVATION_DATE} AS registry_date, state,
       CASE WHEN p.npi IS NULL THEN 'not_in_registry'
            WHEN reported_date IS NULL THEN 'report_undated'
            WHEN registry_date IS NULL THEN 'registry_undated'
            WHEN reported_date = registry_date THEN 'same_date'
            ELSE 'different_date' END AS status
FROM {sql.CLEANED_REPORT} AS r LEFT JOIN providers AS p ON p.npi = r.npi"""

DEACTIVATION_MERGE = f"""
SELECT npi, greatest({_REGISTRY_DEACTIVATION_DATE}, reported_date) AS deactivation_date,
       CASE WHEN {_REGISTRY_DEACTIVATION_DATE} IS NULL AND reported_date IS NOT NULL THEN 'set'
            WHEN reported_date > {_REGISTRY_DEACTIVATION_DATE} THEN 'advanced'
            ELSE 'kept' END AS outcome
FROM providers AS p LEFT JOIN {sql.CLEANED_REPORT} USING (npi)"""

DAILY_ACTIVE_WITH_REPORT = f"""
SELECT state, day, coalesce(sum(delta) FILTER (event_date <= day), 0)::BIGINT AS active_count,
       count(*) FILTER (reported AND event_date <= day) AS report_deactivations
FROM (SELECT state, event_date, delta, false AS reported FROM {sql.FOUR_STATE_EVENTS}
      UNION ALL
      SELECT state, reported_date, -1, true
      FROM {sql.FOUR_STATE_PHYSICIANS} AS p JOIN {sql.CLEANED_REPORT} USING (npi)
      WHERE {_REGISTRY_DEACTIVATION_DATE} IS NULL),
     {sql.select_days_through("2017-05-01")}
WHERE event_date <= DATE '2017-05-01'
GROUP BY state, day"""
