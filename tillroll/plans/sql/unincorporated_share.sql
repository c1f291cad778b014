SELECT county_name, datetyp, period_start,
       sum(if(contains(location_name, 'Unincorporated'), sales, 0))::BIGINT AS unincorporated_sales,
       (sum(sales) - unincorporated_sales)::BIGINT AS town_sales,
       CASE WHEN sum(sales) > 0 THEN unincorporated_sales / sum(sales) END AS share
FROM stored_facts
WHERE datetyp IN ('A', 'Q') AND county_name IS NOT NULL AND period_start IS NOT NULL
GROUP BY county_name, datetyp, period_start
