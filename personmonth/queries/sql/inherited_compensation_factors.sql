WITH own AS (
    SELECT year, naics, avg(l_w) AS l_w
    FROM factors_by_label JOIN industry_code_map USING (industry)
    WHERE l_w IS NOT NULL
    GROUP BY year, naics
),
wanted AS (SELECT naics, unnest(range(2008, 2020))::INTEGER AS year FROM industry_code_map)
SELECT w.naics, w.year, max(o.naics) AS source_naics, arg_max(o.l_w, o.naics) AS l_w
FROM wanted w LEFT JOIN own o ON o.year = w.year AND starts_with(w.naics, o.naics)
GROUP BY w.naics, w.year
