"""Shared DuckDB SQL fragments for the reference queries that the jobs are tested against.

The queries favor readability, using brute force where it is simpler, and share no logic with the
Spark code. Each table is available as a view of the same name.
"""

from carecensus.schema import ADDRESS_COLUMNS, CODE_COLUMNS, PROVIDER_COLUMNS

ADDRESS = ", ".join(ADDRESS_COLUMNS)
RECORD = ", ".join(PROVIDER_COLUMNS)
CODES = f"[{', '.join(CODE_COLUMNS)}]"
LEADING_CODES = f"{CODES}[1 : coalesce(list_position({CODES}, NULL), 16) - 1]"
IN_FOUR_STATES = "state IN ('FL', 'TX', 'CA', 'NY')"

SIZE_BAND_COUNTS = """
    count(*) FILTER (practice_size = 1) AS sole,
    count(*) FILTER (practice_size BETWEEN 2 AND 5) AS small,
    count(*) FILTER (practice_size BETWEEN 6 AND 10) AS medium,
    count(*) FILTER (practice_size > 10) AS large"""


def has_prefix(prefix: str) -> str:
    return f"(len(list_filter({CODES}, lambda c: starts_with(c, '{prefix}'))) > 0)"


IS_PHYSICIAN = has_prefix("20")
IS_PSYCHOLOGIST = has_prefix("103T")
PHYSICIANS = f"(SELECT * FROM providers WHERE {IS_PHYSICIAN})"
FOUR_STATE_PHYSICIANS = f"(SELECT * FROM {PHYSICIANS} WHERE {IN_FOUR_STATES})"


def parse_date(expr: str) -> str:
    return f"""(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND NOT ends_with({expr}, '0000') THEN try_strptime({expr}, '%m/%d/%Y')::DATE END)"""


def upper_ascii(expr: str) -> str:
    return (
        f"translate({expr}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def same_address(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in ADDRESS_COLUMNS
    )


def select_days_through(end: str) -> str:
    return f"""(SELECT unnest(generate_series(
        DATE '2017-03-01', DATE '{end}', INTERVAL 1 DAY))::DATE AS day)"""


def select_practices(physicians: str) -> str:
    return (
        f"(SELECT {ADDRESS}, count(*) AS practice_size FROM {physicians} GROUP BY ALL)"
    )


def select_classification_lookup(taxonomy: str) -> str:
    return f"(SELECT code, max(classification) AS classification FROM {taxonomy} GROUP BY code)"


def select_classifications(physicians: str, taxonomy: str = "taxonomy") -> str:
    """Build a subquery with one row per physician and classification (null included)."""
    return f"""(
        SELECT npi, {ADDRESS}, classification, min(slot)::INTEGER AS first_slot
        FROM (SELECT *, unnest({LEADING_CODES}) AS code, unnest(range(1, 16)) AS slot
              FROM {physicians})
        JOIN {select_classification_lookup(taxonomy)} USING (code)
        GROUP BY ALL)"""


def select_events(physicians: str) -> str:
    return f"""(
        SELECT npi, state, event_type, {parse_date("written")} AS event_date, delta::BIGINT AS delta
        FROM (SELECT npi, state,
                     unnest(['enumeration', 'deactivation', 'reactivation']) AS event_type,
                     unnest([enumeration_date, deactivation_date, reactivation_date]) AS written,
                     unnest([1, -1, 1]) AS delta
              FROM {physicians})
        WHERE event_date IS NOT NULL)"""


def select_ranked_counts(classifications: str) -> str:
    return f"""(
        SELECT state, classification, count(*) AS provider_count,
               row_number() OVER (PARTITION BY state
                                  ORDER BY count(*) DESC, classification NULLS LAST
               )::INTEGER AS state_rank
        FROM {classifications} GROUP BY state, classification)"""


def select_top_classification(classifications: str) -> str:
    return f"SELECT * EXCLUDE (state_rank) FROM {select_ranked_counts(classifications)} WHERE state_rank = 1"


def select_size_distribution(physicians: str) -> str:
    return f"""
        SELECT state, {SIZE_BAND_COUNTS} FROM {select_practices(physicians)}
        WHERE {IN_FOUR_STATES} GROUP BY state"""


def select_daily_active(physicians: str, end: str = "2017-05-01") -> str:
    return f"""
        SELECT state, day,
               coalesce(sum(delta) FILTER (event_date <= day), 0)::BIGINT AS active_count
        FROM {select_events(physicians)}, {select_days_through(end)}
        WHERE {IN_FOUR_STATES} AND event_date <= DATE '{end}'
        GROUP BY state, day"""


PRACTICES = select_practices(PHYSICIANS)
NON_NULL_CLASSIFICATIONS = f"(SELECT * FROM {select_classifications(PHYSICIANS)} WHERE classification IS NOT NULL)"
FOUR_STATE_EVENTS = select_events(FOUR_STATE_PHYSICIANS)

CLEANED_REPORT = f"""(
    SELECT cleaned AS npi, count(*) AS report_rows,
           max({parse_date("deactivation_date")}) AS reported_date
    FROM (SELECT regexp_replace(trim(npi, ' '), '[.]0$', '') AS cleaned, deactivation_date
          FROM deactivations)
    WHERE regexp_full_match(cleaned, '[0-9]{{10}}')
    GROUP BY cleaned)"""

VERSIONS = f"""(
    SELECT *, row_number() OVER (PARTITION BY npi ORDER BY changed_at NULLS FIRST, update_id) AS n
    FROM (SELECT {RECORD} FROM providers
          UNION ALL BY NAME
          SELECT DISTINCT {RECORD}, changed_at, update_id FROM provider_updates))"""

CURRENT_RECORDS = (
    f"(SELECT * FROM {VERSIONS} QUALIFY n = max(n) OVER (PARTITION BY npi))"
)
CURRENT_PHYSICIANS = f"(SELECT * FROM {CURRENT_RECORDS} WHERE {IS_PHYSICIAN})"
