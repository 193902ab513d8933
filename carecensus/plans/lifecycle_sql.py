"""DuckDB SQL equivalents of the ``lifecycle`` jobs."""

from carecensus.plans import inputs_sql as sql
from carecensus.schema import DATE_COLUMNS

_EVENTS = sql.select_events(sql.PHYSICIANS)
_WINDOW = sql.select_days_through("2017-05-01")
_PARSED_DATES = ", ".join(
    f"{sql.parse_date(f'p.{column}')} AS {column}" for column in DATE_COLUMNS
)
_MALFORMED_DATE_COUNT = " + ".join(
    f"(coalesce(p.{column}, '') <> '' AND {sql.parse_date(f'p.{column}')} IS NULL)::INTEGER"
    for column in DATE_COLUMNS
)


def _event_type_counts_sql(predicate: str) -> str:
    return ", ".join(
        f"count(*) FILTER (event_type = '{event_type}' AND {predicate}) AS {event_type}s"
        for event_type in ("enumeration", "deactivation", "reactivation")
    )


LIFECYCLE_DATES = f"SELECT npi, {_PARSED_DATES}, {_MALFORMED_DATE_COUNT} AS malformed_dates FROM providers AS p"

LIFECYCLE_EVENTS = f"SELECT * FROM {_EVENTS}"

OPENING_BALANCE = f"""
SELECT state, {_event_type_counts_sql("event_date < DATE '2017-03-01'")},
       enumerations - deactivations + reactivations AS opening_count
FROM {sql.FOUR_STATE_EVENTS} WHERE event_date <= DATE '2017-05-01' GROUP BY state"""

DAILY_EVENT_COUNTS = f"""
SELECT state, event_date AS day, {_event_type_counts_sql("true")}, sum(delta)::BIGINT AS net_change
FROM {sql.FOUR_STATE_EVENTS}
WHERE event_date BETWEEN DATE '2017-03-01' AND DATE '2017-05-01'
GROUP BY state, event_date"""

DAILY_ACTIVE_PHYSICIANS_ENUMERATED = f"""
SELECT state, day,
       sum(CASE WHEN event_date < DATE '2017-03-01' THEN (event_type = 'enumeration')::INTEGER
                WHEN event_date <= day THEN delta ELSE 0 END)::BIGINT AS active_count
FROM {sql.FOUR_STATE_EVENTS}, {_WINDOW}
GROUP BY state, day
HAVING bool_or(event_date < DATE '2017-03-01' AND event_type <> 'reactivation')"""

ACTIVE_PHYSICIANS_AS_OF = f"""
SELECT npi, state, max(event_date) FILTER (delta > 0) AS active_since
FROM {_EVENTS} WHERE event_date <= DATE '2017-05-01' GROUP BY ALL HAVING sum(delta) > 0"""

DAILY_PRACTICE_SIZE_DISTRIBUTION = f"""
WITH active AS (
    SELECT npi, day FROM {sql.FOUR_STATE_EVENTS} JOIN {_WINDOW} ON event_date <= day
    GROUP BY npi, day HAVING sum(delta) > 0),
sized AS (
    SELECT {sql.ADDRESS}, day, count(*) AS practice_size
    FROM active JOIN providers USING (npi) GROUP BY ALL)
SELECT state, day, count(practice_size) AS active_practices, {sql.SIZE_BAND_COUNTS}
FROM (SELECT unnest(['FL', 'TX', 'CA', 'NY']) AS state) CROSS JOIN {_WINDOW}
LEFT JOIN sized USING (state, day)
GROUP BY state, day"""

PRACTICE_LIFESPANS = f"""
WITH located AS (
    SELECT e.npi, event_date, delta, p.* EXCLUDE (npi)
    FROM {_EVENTS} AS e JOIN (SELECT npi, {sql.ADDRESS} FROM providers) AS p USING (npi)),
days AS (
    SELECT DISTINCT {sql.ADDRESS}, greatest(event_date, DATE '2005-05-23') AS day
    FROM located WHERE event_date <= DATE '2017-05-07'),
sized AS (
    SELECT {sql.ADDRESS}, day, count(*) FILTER (total > 0) AS size
    FROM (SELECT d.*, npi, sum(delta) AS total
          FROM days AS d JOIN located AS e ON {sql.same_address("d", "e")} AND event_date <= day
          GROUP BY ALL)
    GROUP BY ALL)
SELECT {sql.ADDRESS}, min(day) FILTER (size > 0) AS opened_on,
       min(day) FILTER (day > last_staffed) AS closed_on,
       max(size) AS peak_size, arg_max(size, day) AS final_size
FROM (SELECT *, max(day) FILTER (size > 0) OVER (PARTITION BY {sql.ADDRESS}) AS last_staffed
      FROM sized)
GROUP BY ALL HAVING peak_size > 0"""

MONTHLY_ACTIVE_BY_CLASSIFICATION = f"""
SELECT classification, month_start,
       coalesce(sum(delta) FILTER (date_trunc('month', event_date) = month_start), 0)::BIGINT
           AS net_change,
       coalesce(sum(delta) FILTER (event_date <= last_day(month_start)), 0)::BIGINT AS active_count
FROM {sql.NON_NULL_CLASSIFICATIONS} LEFT JOIN {_EVENTS} USING (npi)
CROSS JOIN (SELECT unnest(generate_series(
    DATE '2005-05-01', DATE '2017-05-01', INTERVAL 1 MONTH))::DATE AS month_start)
GROUP BY classification, month_start"""

PHYSICIAN_SURVIVAL = f"""
WITH spans AS (
    SELECT state, coalesce(deactivation_date <= DATE '2017-05-07', false) AS ended,
           (if(ended, deactivation_date, DATE '2017-05-07') - enumeration_date)::INTEGER AS days
    FROM (SELECT state, {_PARSED_DATES} FROM {sql.FOUR_STATE_PHYSICIANS} AS p)
    WHERE enumeration_date <= DATE '2017-05-07'
      AND NOT coalesce(deactivation_date < enumeration_date, false)),
steps AS (
    SELECT state, duration_days, count(*) AS at_risk,
           count(*) FILTER (ended AND days = duration_days) AS deactivated
    FROM (SELECT DISTINCT state, days AS duration_days FROM spans WHERE ended)
    JOIN spans USING (state)
    WHERE days >= duration_days
    GROUP BY ALL)
SELECT *, product(1 - deactivated / at_risk)
              OVER (PARTITION BY state ORDER BY duration_days) AS survival
FROM steps"""

DAILY_EVENT_SPIKES = f"""
WITH daily AS (
    SELECT state, event_type, event_date AS day, count(*) AS event_count
    FROM {_EVENTS} GROUP BY ALL)
SELECT today.*, coalesce(sum(earlier.event_count), 0)::BIGINT AS prior_count
FROM daily AS today
LEFT JOIN daily AS earlier
    ON earlier.state IS NOT DISTINCT FROM today.state AND earlier.event_type = today.event_type
   AND earlier.day BETWEEN today.day - 28 AND today.day - 1
GROUP BY ALL
HAVING today.event_count >= 3 AND 28 * today.event_count > 5 * prior_count"""
