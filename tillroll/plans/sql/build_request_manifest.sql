-- uses: discover_locations, requested_periods
SELECT list_pos, '2' AS naicstyp, location_id,
       'https://stats.revenue.example/results?Year='
       || (SELECT string_agg(token, ',' ORDER BY place) FROM requested_periods)
       || '&Code1=11&Code2=99&Sumby=n2&SicNaics=2'
       || if(location_id = 'Statewide', '', '&Location=' || location_id)
       || '&Format=HTML&TaxType=45' AS url
FROM discover_locations
