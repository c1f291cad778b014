SELECT county_name,
       first_value(county_name) OVER (
           PARTITION BY lower(regexp_replace(county_name, '[\s\p{Zs}]', '', 'g'))
           ORDER BY count(*) DESC, county_name DESC) AS usual_name,
       count(*) AS n_rows, sum(sales)::BIGINT AS sales
FROM stored_facts
WHERE county_name IS NOT NULL
GROUP BY county_name
QUALIFY county_name <> usual_name
