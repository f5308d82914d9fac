SELECT
    if(count(p.tot_emp) = count(*), sum(p.tot_emp), NULL)::BIGINT AS tot_emp,
    if(count(bill) = count(*), sum(bill) / nullif(sum(p.tot_emp), 0), NULL) AS a_mean,
    (sum(p.tot_emp) FILTER (bill IS NOT NULL))::BIGINT AS known_emp,
    sum(bill) / nullif(known_emp, 0) AS known_mean
FROM (SELECT *, tot_emp::DOUBLE * a_mean AS bill FROM survey_panel) p
