SELECT label, count(*) AS n_records FROM use_records GROUP BY label
