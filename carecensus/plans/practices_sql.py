"""DuckDB SQL equivalents of the ``practices`` jobs."""

from carecensus.plans import inputs_sql as sql


def _normalize_address_field(column: str) -> str:
    words = f"string_split(translate({sql.upper_ascii(column)}, '.,#', ''), ' ')"
    return f"""nullif(array_to_string(list_transform(
        list_filter({words}, lambda w: w <> ''),
        lambda w: CASE w WHEN 'STREET' THEN 'ST' WHEN 'AVENUE' THEN 'AVE' WHEN 'ROAD' THEN 'RD'
                         WHEN 'DRIVE' THEN 'DR' WHEN 'BOULEVARD' THEN 'BLVD'
                         WHEN 'SUITE' THEN 'STE' ELSE w END), ' '), '')"""


PRACTICE_SIZES = f"SELECT * FROM {sql.PRACTICES}"

NORMALIZED_PRACTICE_SIZES = f"""
SELECT {_normalize_address_field("address_line1")} AS address_line1, {_normalize_address_field("address_line2")} AS address_line2,
       {_normalize_address_field("city")} AS city, {_normalize_address_field("state")} AS state,
       left({_normalize_address_field("postal_code")}, 5) AS postal_code,
       nullif({_normalize_address_field("country_code")}, 'US') AS country_code,
       sum(practice_size)::BIGINT AS practice_size, count(*) AS spelling_count
FROM {sql.PRACTICES} GROUP BY 1, 2, 3, 4, 5, 6"""

LARGEST_PRACTICES_BY_STATE = f"""
SELECT *, row_number() OVER (
              PARTITION BY state ORDER BY practice_size DESC, {sql.ADDRESS})::INTEGER AS state_rank,
       practice_size / sum(practice_size) OVER (PARTITION BY state) AS state_share
FROM {sql.PRACTICES} QUALIFY state_rank <= 10"""

THREE_PHYSICIAN_ROSTERS = f"""
SELECT {sql.ADDRESS}, string_agg(npi, ',' ORDER BY npi) AS npis
FROM {sql.PHYSICIANS} GROUP BY ALL HAVING count(*) = 3"""

PHYSICIAN_PRACTICE_PROFILE = f"""
SELECT npi, count(*) OVER (PARTITION BY {sql.ADDRESS}) AS practice_size,
       CASE WHEN practice_size = 1 THEN 'sole' WHEN practice_size <= 5 THEN 'small'
            WHEN practice_size <= 10 THEN 'medium' ELSE 'large' END AS size_band,
       CASE WHEN since IS NOT NULL
            THEN rank() OVER (PARTITION BY {sql.ADDRESS} ORDER BY since) END AS seniority_rank
FROM (SELECT *, {sql.parse_date("enumeration_date")} AS since FROM {sql.PHYSICIANS})"""

PRACTICE_SPECIALTY_MIX = f"""
SELECT p.*, count(classification) AS classification_count,
       first(classification ORDER BY holders DESC, classification) AS top_classification,
       coalesce(max(holders), 0) AS top_count,
       coalesce(max(holders), 0) = max(p.practice_size) AS single_specialty
FROM {sql.PRACTICES} AS p
LEFT JOIN (SELECT {sql.ADDRESS}, classification, count(*) AS holders
           FROM {sql.NON_NULL_CLASSIFICATIONS} GROUP BY ALL) AS h ON {sql.same_address("p", "h")}
WHERE practice_size >= 2
GROUP BY ALL"""

CITY_PRACTICE_CONCENTRATION = f"""
SELECT state, city, sum(practice_size)::BIGINT AS physicians, count(*) AS practices,
       max(part) AS largest_share, sum(part * part) AS concentration
FROM (SELECT *, practice_size / sum(practice_size) OVER (PARTITION BY state, city) AS part
      FROM {sql.PRACTICES})
WHERE state IS NOT NULL AND city IS NOT NULL
GROUP BY ALL"""
