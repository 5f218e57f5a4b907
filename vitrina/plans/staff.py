"""Staff reports: headcount by organisational unit, and tenure bands.

Tenure bands don't read the employment history but derive
stand-in stints from the order book: each order is a stint of customer
``o_custkey`` (the employee) in museum ``c_nationkey``, starting on the order
date and, unless the order is still open ('O'), ending
``(o_orderkey mod 365) * (c_nationkey + 1)`` days later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.dates import completed_years
from vitrina.operators.history import latest_per_key
from vitrina.operators.hierarchy import with_ancestors
from vitrina.sources.tables import read_table


def stints_from_orders(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """(id_empleado, id_museo, fecha_inicio, fecha_fin, _tiebreak) stints."""
    j = orders.select("o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate").join(
        customer.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey"), "o_custkey")
    start = F.to_date("o_orderdate")
    days = ((F.col("o_orderkey") % 365) * (F.col("c_nationkey") + 1)).cast("int")
    end = F.when(F.col("o_orderstatus") == "O", F.lit(None).cast("date")).otherwise(F.date_add(start, days))
    return j.select(F.col("o_custkey").alias("id_empleado"),
                    F.col("c_nationkey").cast("bigint").alias("id_museo"),
                    start.alias("fecha_inicio"), end.alias("fecha_fin"),
                    F.col("o_orderkey").alias("_tiebreak"))


def staff_turnover_band(stints: DataFrame) -> DataFrame:
    """Band per museum from the mean completed years of each employee's
    latest finished stint there: 1 above 10 years, 2 from 5 to 10, 3 below
    5, NULL without finished stints."""
    finished = stints.where(F.col("fecha_fin").isNotNull())
    latest = latest_per_key(finished, ["id_museo", "id_empleado"],
                            [F.col("fecha_inicio").desc(), F.col("_tiebreak").desc()])
    means = (latest.groupBy("id_museo")
             .agg(F.avg(completed_years("fecha_inicio", "fecha_fin").cast("double")).alias("media_anos")))
    museums = stints.select("id_museo").distinct()
    band = (F.when(F.col("media_anos") > 10, 1).when(F.col("media_anos") >= 5, 2)
            .when(F.col("media_anos").isNotNull(), 3)).cast("int")
    return (museums.join(means, "id_museo", "left")
            .select("id_museo", "media_anos", band.alias("banda")))


def run_staff_turnover_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return staff_turnover_band(stints_from_orders(read_table(spark, base_dir, "orders"),
                                                  read_table(spark, base_dir, "customer")))


STAFF_TURNOVER_BAND_SQL = """
WITH s AS (SELECT o.o_custkey AS emp, CAST(c.c_nationkey AS BIGINT) AS museo, o.o_orderkey AS k,
                  CAST(o.o_orderdate AS DATE) AS ini,
                  CASE WHEN o.o_orderstatus = 'O' THEN NULL
                       ELSE CAST(o.o_orderdate AS DATE) + CAST((o.o_orderkey % 365) * (c.c_nationkey + 1) AS INTEGER)
                  END AS fin
           FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey),
l AS (SELECT *, row_number() OVER (PARTITION BY museo, emp ORDER BY ini DESC, k DESC) AS rn
      FROM s WHERE fin IS NOT NULL),
m AS (SELECT museo, avg(CAST(date_part('year', age(fin, ini)) AS DOUBLE)) AS media FROM l WHERE rn = 1 GROUP BY 1)
SELECT d.museo AS id_museo, m.media AS media_anos,
       CAST(CASE WHEN m.media > 10 THEN 1 WHEN m.media >= 5 THEN 2 WHEN m.media IS NOT NULL THEN 3 END AS INTEGER) AS banda
FROM (SELECT DISTINCT museo FROM s) d LEFT JOIN m ON m.museo = d.museo
"""


def staff_by_org_unit(estructura: DataFrame, stints: DataFrame, day: str = "2025-12-31") -> DataFrame:
    """Employees of each organisational unit on ``day``: those in the unit itself
    and those in it or any unit below it, each counted once."""
    today = F.lit(day).cast("date")
    units = (estructura.where("clase = 'organizacional'")
             .select("id_museo", "id_estructura", F.col("id_jerarquia_estructura").alias("_parent")).distinct())
    staff = (stints.where((F.col("fecha_inicio") <= today)
                          & (F.col("fecha_fin").isNull() | (F.col("fecha_fin") >= today)))
             .select("id_museo", F.col("id_estructura_org").alias("_below"), "id_empleado").distinct())
    covered = (with_ancestors(units, "id_museo", "id_estructura", "_parent")
               .select("id_museo", F.col("id_estructura").alias("_below"), F.col("ancestor").alias("id_estructura")))
    own = F.when(F.col("_below") == F.col("id_estructura"), F.col("id_empleado"))
    # One row per unit and employee, so that both counts need no further distinct.
    people = (covered.join(staff, ["id_museo", "_below"], "left")
              .groupBy("id_museo", "id_estructura", "id_empleado").agg(F.count(own).alias("_own")))
    return (people.groupBy("id_museo", "id_estructura")
            .agg(F.count(F.when(F.col("_own") > 0, 1)).alias("n_propios"), F.count("id_empleado").alias("n_total")))


def run_staff_by_org_unit(spark: SparkSession, base_dir: str, day: str = "2025-12-31") -> DataFrame:
    return staff_by_org_unit(read_table(spark, base_dir, "estructura"),
                             read_table(spark, base_dir, "historico_empleado"), day)


STAFF_BY_ORG_UNIT_SQL = """
WITH RECURSIVE u AS (SELECT DISTINCT id_museo, id_estructura, id_jerarquia_estructura AS padre
                     FROM estructura WHERE clase = 'organizacional'),
c(id_museo, id_estructura, arriba) AS (
  SELECT id_museo, id_estructura, id_estructura FROM u
  UNION SELECT c.id_museo, c.id_estructura, u.padre FROM c JOIN u ON u.id_museo = c.id_museo
        AND u.id_estructura = c.arriba WHERE u.padre IS NOT NULL),
s AS (SELECT DISTINCT id_museo, id_estructura_org, id_empleado FROM historico_empleado
      WHERE fecha_inicio <= DATE '2025-12-31' AND (fecha_fin IS NULL OR fecha_fin >= DATE '2025-12-31'))
SELECT u.id_museo, u.id_estructura,
       count(DISTINCT CASE WHEN c.id_estructura = u.id_estructura THEN s.id_empleado END) AS n_propios,
       count(DISTINCT s.id_empleado) AS n_total
FROM u JOIN c ON c.id_museo = u.id_museo AND c.arriba = u.id_estructura
LEFT JOIN s ON s.id_museo = c.id_museo AND s.id_estructura_org = c.id_estructura
GROUP BY ALL
"""
