PIVOT (SELECT county_name, period_start, 'n' || naics AS code, sales
       FROM stored_facts
       WHERE datetyp = 'A' AND county_name IS NOT NULL AND period_start IS NOT NULL
         AND naics IN (11, 21, 22, 23, 31, 32, 33, 42, 44, 45, 48, 49, 51, 52, 53, 54, 55, 56, 61,
                       62, 71, 72, 81, 92, 99))
ON code IN (n11, n21, n22, n23, n31, n32, n33, n42, n44, n45, n48, n49, n51, n52, n53, n54, n55,
            n56, n61, n62, n71, n72, n81, n92, n99)
USING avg(sales)
