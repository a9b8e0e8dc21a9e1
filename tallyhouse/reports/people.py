"""Sales force reports: target attainment, territory coverage, hire cohorts and teams."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import full_years_between
from tallyhouse.functions.money import subtract_amounts, safe_divide
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import attach, lookup, matching
from tallyhouse.operators.ranking import with_rank
from tallyhouse.sales import (
    MARKET_KEYS,
    REVIEW_YEAR,
    get_calendar_orders,
    get_orders_for_year,
    aggregate_targets_by_person,
    get_person_yearly_totals,
    sales,
)
from tallyhouse.schema.source import ORDER, REGION, SALES_PERSON, SALES_REGION
from tallyhouse.schema.table import TOTAL_TYPE
from tallyhouse.sources.extracts import Extracts


def sales_person_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each salesperson's yearly sales to target, ranked within the year by the difference.

    Ties share a rank. Salespeople without a positive target are included but not ranked.
    """
    has_target = F.col("total_kpi") > 0
    attainment = get_person_yearly_totals(Extracts(spark, folder)).withColumns(
        {
            "sales_minus_kpi": F.when(
                has_target, subtract_amounts("total_sales", "total_kpi")
            ),
            "attainment": F.when(has_target, safe_divide("total_sales", "total_kpi")),
        }
    )
    return with_rank(attainment, ["calendar_year"], "sales_minus_kpi", "year_rank")


def kpi_reached_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first date on which each salesperson's year-to-date sales reached their target.

    Sales and returns are netted per day, and a later drop below the target does not change the
    date. The date is null if the target was never reached.
    """
    source = Extracts(spark, folder)
    person_year_keys = ["sales_person_id", "sales_year"]
    ytd_window = Window.partitionBy(*person_year_keys).orderBy("sales_order_date")
    daily_sales = (
        sales(source)
        .withColumn("sales_year", F.col("calendar_year").cast("smallint"))
        .groupBy(*person_year_keys, "sales_order_date")
        .agg(F.sum("sale_price").alias("day_sales"))
        .withColumn("to_date", F.sum("day_sales").over(ytd_window).cast(TOTAL_TYPE))
    )
    reached_date = F.expr("IF(to_date >= total_kpi, sales_order_date, NULL)")
    return (
        aggregate_targets_by_person(source)
        .filter("total_kpi > 0")
        .join(daily_sales, person_year_keys, "left")
        .groupBy(*person_year_keys, "total_kpi")
        .agg(
            F.min(reached_date).alias("reached_date"),
            F.min_by("to_date", reached_date).alias("sales_at_date"),
        )
    )


def territory_coverage(
    spark: SparkSession, folder: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """Count assignments, salespeople, idle assignments and covered orders per market for a year.

    An assignment is idle if it has no orders that year. An order is covered if it was sold by
    someone other than the salesperson assigned to its sales region.
    """
    source = Extracts(spark, folder)
    assignments = source.current(SALES_REGION).withColumnRenamed(
        "sales_person_id", "holder_id"
    )
    order_counts = (
        get_orders_for_year(source, year)
        .groupBy(SALES_REGION.key, "sales_person_id")
        .count()
    )
    activity = (
        attach(order_counts, assignments, SALES_REGION.key)
        .groupBy(SALES_REGION.key)
        .agg(
            F.sum("count").alias("orders"),
            F.expr("sum(IF(sales_person_id <> holder_id, count, 0)) AS covered"),
        )
    )
    assignments_with_activity = assignments.join(activity, SALES_REGION.key, "left")
    return (
        lookup(assignments_with_activity, source.current(REGION), REGION.key)
        .fillna(0, ["orders", "covered"])
        .groupBy(*MARKET_KEYS)
        .agg(
            F.count("*").alias("assignments"),
            F.count_distinct("holder_id").alias("people"),
            F.expr("count_if(orders = 0) AS idle_assignments"),
            F.sum("orders").alias("order_count"),
            F.sum("covered").alias("covered_orders"),
        )
    )


def hire_cohort_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales per active salesperson by hire-year cohort and tenure.

    Tenure is measured in full years since the hire date. Sales before that date are excluded.
    """
    source = Extracts(spark, folder)
    people = source.current(SALES_PERSON).withColumn("hire_year", F.year("hire_date"))
    orders = (
        attach(get_calendar_orders(source), people, source.link(ORDER, SALES_PERSON))
        .filter("hire_date <= sales_order_date")
        .withColumn(
            "service_years", full_years_between("hire_date", "sales_order_date")
        )
    )
    cohort_sales = (
        sales(source, orders)
        .groupBy("hire_year", "service_years")
        .agg(
            F.count_distinct(SALES_PERSON.key).alias("active_people"),
            F.sum("sale_price").alias("total_sales"),
        )
    )
    cohort_sizes = people.groupBy("hire_year").agg(F.count("*").alias("cohort_size"))
    return lookup(cohort_sales, cohort_sizes, "hire_year").select(
        "hire_year",
        "service_years",
        "cohort_size",
        "active_people",
        "total_sales",
        safe_divide("total_sales", "active_people").alias("sales_per_person"),
    )


def sales_team_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group salespeople into informal teams using connected components.

    An edge links two salespeople if one took an order in the other's sales region. ``team_id`` is
    the lowest salesperson ID in the component; isolated salespeople form teams of one.
    """
    source = Extracts(spark, folder)
    people = source.current(SALES_PERSON).select(SALES_PERSON.key)
    assignments = source.current(SALES_REGION).withColumnRenamed(
        SALES_PERSON.key, "holder_id"
    )
    person_regions = (
        source.current(ORDER).select(SALES_PERSON.key, SALES_REGION.key).distinct()
    )
    edges = attach(
        matching(person_regions, people, SALES_PERSON.key),
        matching(assignments, people.toDF("holder_id"), "holder_id"),
        SALES_REGION.key,
    )
    components = connected_components(edges.select(SALES_PERSON.key, "holder_id"))
    non_root_members = components.toDF(SALES_PERSON.key, "team_id")
    members = people.join(non_root_members, SALES_PERSON.key, "left").withColumn(
        "team_id", F.coalesce("team_id", SALES_PERSON.key)
    )
    team_sizes = non_root_members.groupBy("team_id").agg(
        (F.count("*") + 1).alias("team_size")
    )
    return lookup(members, team_sizes, "team_id").fillna({"team_size": 1})
