SELECT *
FROM estimate_revision_history
WHERE valid_from <= TIMESTAMPTZ '2018-05-01 00:00:00+00'
    AND (valid_to <= TIMESTAMPTZ '2018-05-01 00:00:00+00') IS NOT TRUE
