-- The days that the calendar file yields.
sound_day AS (
    SELECT line_no, f
    FROM (
        SELECT line_no, string_split(regexp_replace(line_text, '\r$', ''), ',') AS f
        FROM calendar_csv WHERE line_no > (SELECT min(line_no) FROM calendar_csv)
    )
    WHERE len(f) = 17 AND NOT list_contains(f, '')
      AND regexp_full_match(f[1] || f[3] || f[9] || f[15] || f[16] || f[17], '[0-9]+')
      AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(f[2] AS DATE)) > 0
      AND try_cast(f[1] AS INT) IS NOT NULL AND try_cast(f[15] AS SMALLINT) IS NOT NULL
      AND list_count([try_cast(x AS UTINYINT) FOR x IN [f[3], f[9], f[16], f[17]]]) = 4
      AND list_max([length(x) FOR x IN f[4:7] || f[10:13]]) <= 10
      AND length(f[8]) <= 3 AND length(f[14]) <= 3
),
loaded_day AS (
    SELECT try_cast(f[1] AS INT) AS date_id, f FROM sound_day
    QUALIFY line_no = min(line_no) OVER (PARTITION BY try_cast(f[1] AS INT))
        AND line_no = min(line_no) OVER (PARTITION BY f[2])
)
