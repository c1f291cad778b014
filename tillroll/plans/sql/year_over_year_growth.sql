WITH periods AS (
    SELECT county_name, naics, datetyp, date_trunc('quarter', period_start)::DATE AS date,
           sum(sales)::BIGINT AS sales
    FROM stored_facts
    WHERE datetyp IN ('A', 'Q') AND county_name IS NOT NULL AND naics IS NOT NULL
      AND period_start IS NOT NULL
    GROUP BY ALL
)
SELECT periods.*, prior.sales AS prior_sales,
       CASE WHEN prior.sales > 0 THEN (periods.sales - prior.sales) / prior.sales END AS growth
FROM periods
LEFT JOIN (SELECT * REPLACE ((date + INTERVAL 1 YEAR)::DATE AS date) FROM periods) AS prior
    USING (county_name, naics, datetyp, date)
