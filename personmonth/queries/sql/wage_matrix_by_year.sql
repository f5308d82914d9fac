SELECT *
FROM (SELECT target, naics, 'y' || year AS heading, a_mean FROM occupation_wages)
PIVOT (
    max(a_mean) FOR heading IN (
        'y2008', 'y2009', 'y2010', 'y2011', 'y2012', 'y2013',
        'y2014', 'y2015', 'y2016', 'y2017', 'y2018', 'y2019'
    )
)
