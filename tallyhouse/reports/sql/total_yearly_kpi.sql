SELECT sales_year, country_name, segment_name, sum(kpi)::DECIMAL(29,4) AS total_yearly_kpi
FROM now_target
LEFT JOIN now_country USING (country_id)
LEFT JOIN now_market_segment USING (segment_id)
GROUP BY ALL
