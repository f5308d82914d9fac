-- Each target's codes with the crosswalk column that they stand in.
WITH links AS (
    SELECT n.oes19 AS target, n.oes19, n.oes18, n.soc10, o.oes10, o.soc00
    FROM crosswalk_new n LEFT JOIN crosswalk_old o ON n.soc10 = o.soc10
    WHERE n.oes19 IS NOT NULL
)
SELECT DISTINCT target, vintage, occ_code
FROM links UNPIVOT (occ_code FOR vintage IN (oes19, oes18, soc10, oes10, soc00))
