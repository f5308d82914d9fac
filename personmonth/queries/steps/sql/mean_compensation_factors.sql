SELECT naics, CASE WHEN count(f.l_w) = count(*) THEN avg(f.l_w) END AS l_w
FROM compensation_factors f
GROUP BY naics
