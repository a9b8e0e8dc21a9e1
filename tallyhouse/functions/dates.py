"""Date keys and calendar attributes that are independent of locale and time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, from Sunday to Saturday.
DAY_NAMES = {
    "english": "Sunday Monday Tuesday Wednesday Thursday Friday Saturday",
    "spanish": "Domingo Lunes Martes Miércoles Jueves Viernes Sábado",
    "french": "Dimanche Lundi Mardi Mercredi Jeudi Vendredi Samedi",
    "german": "Sonntag Montag Dienstag Mittwoch Donnerstag Freitag Samstag",
}

# Month names, from January to December.
MONTH_NAMES = {
    "english": "January February March April May June "
    "July August September October November December",
    "spanish": "Enero Febrero Marzo Abril Mayo Junio "
    "Julio Agosto Septiembre Octubre Noviembre Diciembre",
    "french": "Janvier Février Mars Avril Mai Juin "
    "Juillet Août Septembre Octobre Novembre Décembre",
    "german": "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
}


def date_key(date_col: str) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def semester(date_col: str) -> Column:
    """Return 1 for January to June and 2 for July to December."""
    return F.expr(f"int((month({date_col}) + 5) DIV 6)")


def full_years_between(start_col: str, end_col: str) -> Column:
    """Count completed years. A 29 February anniversary falls on 1 March in non-leap years."""
    return F.floor((date_key(end_col) - date_key(start_col)) / 10000).cast("int")


def weekday_count_in_quarter(date_col: str) -> Column:
    """Count the occurrences of the date's weekday in its quarter."""
    quarter_start = f"trunc({date_col}, 'quarter')"
    quarter_end = f"last_day(add_months({quarter_start}, 2))"
    return F.expr(
        f"datediff({date_col}, {quarter_start}) DIV 7 + 1 + datediff({quarter_end}, {date_col}) DIV 7"
    )


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Return the date dimension columns, keyed by name. Weeks start on Sunday (day 1)."""
    weekday = F.dayofweek(date_col)
    month = F.month(date_col)
    day_names = {
        language: _nth_name(names, weekday) for language, names in DAY_NAMES.items()
    }
    month_names = {
        language: _nth_name(names, month) for language, names in MONTH_NAMES.items()
    }
    return {
        "date_id": date_key(date_col),
        "full_date": F.col(date_col),
        "day_number_of_week": weekday,
        **{
            f"{language}_day_name_of_week": name for language, name in day_names.items()
        },
        "day_name_of_week_abbr": F.substring(day_names["english"], 1, 3),
        "month_number_of_year": month,
        **{f"{language}_month_name": name for language, name in month_names.items()},
        "month_name_abbr": F.substring(month_names["english"], 1, 3),
        "calendar_year": F.year(date_col),
        "calendar_quarter": F.quarter(date_col),
        "calendar_semester": semester(date_col),
    }


def _nth_name(names: str, position: Column) -> Column:
    return F.element_at(F.split(F.lit(names), " "), position)
