SELECT date_id, f[2]::DATE AS full_date, f[3]::SMALLINT AS day_number_of_week,
       f[4] AS english_day_name_of_week, f[5] AS spanish_day_name_of_week,
       f[6] AS french_day_name_of_week, f[7] AS german_day_name_of_week,
       f[8] AS day_name_of_week_abbr, f[9]::SMALLINT AS month_number_of_year,
       f[10] AS english_month_name, f[11] AS spanish_month_name, f[12] AS french_month_name,
       f[13] AS german_month_name, f[14] AS month_name_abbr, f[15]::SMALLINT AS calendar_year,
       f[16]::SMALLINT AS calendar_quarter, f[17]::SMALLINT AS calendar_semester
FROM loaded_day
