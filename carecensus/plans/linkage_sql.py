"""DuckDB SQL equivalents of the ``linkage`` jobs that are straightforward to express in SQL."""

from carecensus.plans import inputs_sql as sql

SIMILAR_ADDRESS_PAIRS = f"""
WITH lines AS (
    SELECT state, city, line, list_distinct(list_transform(
        range(1, length(line) - 1), lambda i: substring({sql.upper_ascii("line")}, i, 3))) AS grams
    FROM (SELECT DISTINCT state, city, address_line1 AS line FROM {sql.PHYSICIANS})
    WHERE length(line) >= 3)
SELECT state, city, a.line AS line_a, b.line AS line_b,
       len(list_intersect(a.grams, b.grams)) / list_unique(a.grams || b.grams) AS similarity
FROM lines AS a JOIN lines AS b USING (state, city)
WHERE a.line < b.line AND similarity >= 0.7"""

REPLACEMENT_NPI_RESOLUTION = """
WITH RECURSIVE walk AS (
    SELECT npi, replacement_npi AS target, [npi] AS seen
    FROM providers WHERE replacement_npi IS NOT NULL
    UNION ALL
    SELECT walk.npi, p.replacement_npi, list_append(seen, p.npi)
    FROM walk JOIN providers AS p ON p.npi = walk.target
    WHERE p.replacement_npi IS NOT NULL AND NOT list_contains(seen, p.npi)),
ends AS (
    SELECT *, list_contains(seen, target) AS loops FROM walk
    QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY npi))
SELECT npi, if(loops, NULL, target) AS final_npi, if(loops, NULL, len(seen))::INTEGER AS hops,
       CASE WHEN loops THEN 'cycle' WHEN target IN (SELECT npi FROM providers) THEN 'resolved'
            ELSE 'dangling' END AS status
FROM ends"""
