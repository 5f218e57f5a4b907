"""Ticket sales to expect, for planning staff and ticket desks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.plans.common import distinct_tickets
from vitrina.sources.tables import read_table

YEAR, RECENT = 364, 56  # days; whole weeks, so that every weekday counts alike


def visits_forecast(ticket: DataFrame, museo: DataFrame, last_day: str = "2025-11-30", days: int = 28) -> DataFrame:
    """Tickets that each museum is likely to sell on each of the ``days`` after ``last_day``.

    The mean of the same weekday over the past year, which is steadier than that of
    a few weeks, is brought to the museum's level of the last eight weeks. Only
    sales up to ``last_day`` are read. Museums without recent sales get 0.
    """
    last = F.lit(last_day).cast("date")
    since = lambda n: F.date_sub(last, n - 1).cast("timestamp_ntz")
    sold = F.col("fecha_hora_ticket")
    sales = distinct_tickets(ticket.where((sold >= since(YEAR)) & (sold < F.date_add(last, 1).cast("timestamp_ntz"))),
                             "id_museo", "fecha_hora_ticket")
    # One row per museum and weekday.
    weekdays = (sales.groupBy("id_museo", F.weekday("fecha_hora_ticket").alias("_weekday"))
                .agg(F.count(F.lit(1)).alias("_year"), F.count_if(sold >= since(RECENT)).alias("_recent")))
    level = weekdays.groupBy("id_museo").agg((F.sum("_recent") / RECENT / (F.sum("_year") / YEAR)).alias("_level"))
    ahead = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days)))
    return (museo.select("id_museo").distinct().withColumn("fecha", ahead).withColumn("_weekday", F.weekday("fecha"))
            .join(weekdays, ["id_museo", "_weekday"], "left").join(level, "id_museo", "left")
            .select("id_museo", "fecha", F.coalesce(F.col("_year") / (YEAR // 7) * F.col("_level"), F.lit(0.0)).alias("pronostico")))


def run_visits_forecast(spark: SparkSession, base_dir: str, last_day: str = "2025-11-30", days: int = 28) -> DataFrame:
    return visits_forecast(read_table(spark, base_dir, "ticket"), read_table(spark, base_dir, "museo"), last_day, days)
