SELECT table_name, row_id, lower(rtrim(raw_value, ' ')) AS normal_value,
       count(*) OVER (PARTITION BY table_name, normal_value) AS shared_by
FROM (
    SELECT 'country', * FROM now_country
    UNION ALL SELECT 'market_segment', * FROM now_market_segment
    UNION ALL SELECT 'product', * FROM now_product
    UNION ALL
    SELECT 'calendar_csv', line_no, string_split(line_text, ',')[2]
    FROM calendar_csv WHERE line_no > (SELECT min(line_no) FROM calendar_csv)
) delivered (table_name, row_id, raw_value)
WHERE raw_value IS NOT NULL
QUALIFY shared_by > 1
