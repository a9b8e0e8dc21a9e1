WITH day AS (
    SELECT unnest(generate_series(DATE '2018-01-01', last_day, INTERVAL 1 DAY))::DATE AS d
    FROM (
        SELECT make_date(greatest(max(year(sales_order_date)), 2018), 12, 31) AS last_day
        FROM now_sales_order
    )
)
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS full_date,
       (dayofweek(d) + 1)::SMALLINT AS day_number_of_week, dayname(d) AS english_day_name_of_week,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(d)]
           AS spanish_day_name_of_week,
       ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(d)]
           AS french_day_name_of_week,
       ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag'][isodow(d)]
           AS german_day_name_of_week,
       strftime(d, '%a') AS day_name_of_week_abbr, month(d)::SMALLINT AS month_number_of_year,
       monthname(d) AS english_month_name,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(d)] AS spanish_month_name,
       ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre',
        'Octobre', 'Novembre', 'Décembre'][month(d)] AS french_month_name,
       ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September',
        'Oktober', 'November', 'Dezember'][month(d)] AS german_month_name,
       strftime(d, '%b') AS month_name_abbr, year(d)::SMALLINT AS calendar_year,
       quarter(d)::SMALLINT AS calendar_quarter,
       if(month(d) <= 6, 1, 2)::SMALLINT AS calendar_semester
FROM day
