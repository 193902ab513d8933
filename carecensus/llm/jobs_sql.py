"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

URL_VERDICTS = """
WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, best.domain || best.prefix AS rule,
       coalesce(best.verdict, CASE
           WHEN regexp_matches(
               host, '(^|[-.0-9])(ads|adult|bets|betting|casino|pills|porn|spam|xxx)($|[-.0-9])'
           ) THEN 'block' ELSE 'allow' END) AS verdict
FROM located LEFT JOIN LATERAL (
    SELECT * FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    ORDER BY length(domain || prefix) DESC LIMIT 1
) AS best ON true
"""
