-- Quarterly sales per county, sector and calendar quarter.
SELECT county_name, naics, date_trunc('quarter', period_start)::DATE AS quarter_start,
       year(period_start)::INT AS year, quarter(period_start)::INT AS quarter,
       sum(sales)::BIGINT AS sales
FROM stored_facts
WHERE datetyp = 'Q' AND county_name IS NOT NULL AND naics IS NOT NULL AND period_start IS NOT NULL
GROUP BY ALL
