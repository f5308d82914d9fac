WITH RECURSIVE links AS (
    SELECT target AS a, occ_code AS b FROM occupation_code_sets
    UNION
    SELECT occ_code, target FROM occupation_code_sets
),
reachable AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reachable r JOIN links l ON r.b = l.a
)
SELECT
    a AS occ_code,
    min(b) AS family,
    count(*) AS n_codes,
    count(*) FILTER (b IN (SELECT target FROM occupation_code_sets)) AS n_targets
FROM reachable
GROUP BY a
