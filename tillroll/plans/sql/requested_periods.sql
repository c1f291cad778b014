-- The 62 periods of a request, with their place in its address.
SELECT year || ending AS token, datetyp, make_date(year, month, 1) AS period_start,
       year * 5 + place AS place
FROM range(2005, 2017) AS years(year),
     (VALUES ('AN', 'A', 1, 0), ('Q1', 'Q', 1, 1), ('Q2', 'Q', 4, 2), ('Q3', 'Q', 7, 3),
             ('Q4', 'Q', 10, 4)) AS endings(ending, datetyp, month, place)
UNION ALL SELECT '2018Q1', 'Q', DATE '2018-01-01', 0
UNION ALL SELECT '2017Q4', 'Q', DATE '2017-10-01', 1
