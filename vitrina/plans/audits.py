"""Audits of the declared constraints: NOT NULL and widths, value lists,
primary keys and foreign keys, counted per table and column.

Each table is scanned once per audit and every count is a map-side combined
aggregate, so the audits cost about one pass over the data.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources.specs import SPECS, SUPPLIED_TABLES
from vitrina.sources.tables import read_table


# A task that groups whole rows keeps about this many at once.
ROWS_PER_TASK = 1_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def required_field_violations(df: DataFrame, table: str) -> DataFrame:
    """(tabla, columna, reason, n_rows) for NULLs in NOT NULL columns
    (``null_value``) and text longer than its width in code points
    (``too_long``); combinations without offending rows are dropped."""
    spec = SPECS[table]
    present = set(df.columns)
    checks = []
    for c in spec.columns:
        if not c.nullable:
            cond = F.col(c.name).isNull() if c.name in present else F.lit(True)
            checks.append((c.name, "null_value", cond))
        if c.width is not None and c.name in present:
            checks.append((c.name, "too_long", F.char_length(c.name) > c.width))
    counts = df.agg(*[F.count(F.when(cond, 1)).alias(f"_{i}")
                      for i, (_, _, cond) in enumerate(checks)])
    pairs = [F.struct(F.lit(col).alias("columna"), F.lit(reason).alias("reason"),
                      F.col(f"_{i}").alias("n_rows"))
             for i, (col, reason, _) in enumerate(checks)]
    return (counts.select(F.explode(F.array(*pairs)).alias("v"))
            .select(F.lit(table).alias("tabla"), "v.columna", "v.reason", "v.n_rows")
            .where(F.col("n_rows") > 0))


def audit_required_fields(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([required_field_violations(df, name) for name, df in tables.items()])


def _supplied(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in SUPPLIED_TABLES}


def run_audit_required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_required_fields(_supplied(spark, base_dir))


def _required_sql() -> str:
    parts = []
    for name in SUPPLIED_TABLES:
        for c in SPECS[name].columns:
            if not c.nullable:
                parts.append(f"SELECT '{name}' AS tabla, '{c.name}' AS columna, 'null_value' AS reason, "
                             f"count(*) AS n_rows FROM {name} WHERE {c.name} IS NULL")
            if c.width is not None:
                parts.append(f"SELECT '{name}', '{c.name}', 'too_long', count(*) FROM {name} "
                             f"WHERE length({c.name}) > {c.width}")
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE n_rows > 0"


AUDIT_REQUIRED_FIELDS_SQL = _required_sql()


def domain_violations(df: DataFrame, table: str) -> DataFrame:
    """(tabla, columna, valor, n_rows) for values outside the declared lists
    or ranges; NULL passes, comparison is exact."""
    spec = SPECS[table]
    frames = []
    for col, values in spec.value_lists.items():
        bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        frames.append(bad.groupBy(F.col(col).cast("string").alias("valor"))
                      .agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(table).alias("tabla"), F.lit(col).alias("columna"),
                              "valor", "n_rows"))
    for col, (lo, hi) in spec.value_ranges.items():
        bad = df.where(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))
        frames.append(bad.groupBy(F.col(col).cast("string").alias("valor"))
                      .agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(table).alias("tabla"), F.lit(col).alias("columna"),
                              "valor", "n_rows"))
    return _union(frames) if frames else None


DOMAIN_TABLES = ("obra", "ticket", "tipo_ticket_historico", "horario", "historico_obra_movimiento")


def audit_domains(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [domain_violations(df, name) for name, df in tables.items()]
    return _union([f for f in frames if f is not None])


def run_audit_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_domains({n: read_table(spark, base_dir, n) for n in DOMAIN_TABLES})


def _domains_sql() -> str:
    parts = []
    for name in DOMAIN_TABLES:
        spec = SPECS[name]
        for col, values in spec.value_lists.items():
            lst = ", ".join("'" + v + "'" for v in values)
            parts.append(f"SELECT '{name}' AS tabla, '{col}' AS columna, CAST({col} AS VARCHAR) AS valor, "
                         f"count(*) AS n_rows FROM {name} WHERE {col} IS NOT NULL AND {col} NOT IN ({lst}) "
                         f"GROUP BY 3")
        for col, (lo, hi) in spec.value_ranges.items():
            parts.append(f"SELECT '{name}', '{col}', CAST({col} AS VARCHAR), count(*) FROM {name} "
                         f"WHERE {col} IS NOT NULL AND {col} NOT BETWEEN {lo} AND {hi} GROUP BY 3")
    return "\nUNION ALL ".join(parts)


AUDIT_DOMAINS_SQL = _domains_sql()


def primary_key_profile(df: DataFrame, table: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """(tabla, n_rows, n_keys_repeated, n_surplus, n_exact_copies) for one table.

    Rows are counted per distinct row, then per key, within one shuffle on
    the key.
    """
    spec = SPECS[table]
    cols = [c for c in df.columns]
    # Partitioning on the key serves both groupings (the key is part of the
    # row), so the table is shuffled once. Long tables get more tasks, not larger ones.
    tasks = math.ceil(df.count() / rows_per_task)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(max(tasks, usual), *spec.primary_key) if tasks > 1 else df.repartition(*spec.primary_key)
    per_row = dealt.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*spec.primary_key).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(
        F.lit(table).alias("tabla"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("_rows") >= 2, 1)).alias("n_keys_repeated"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("n_surplus"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_variants"), F.lit(0)))
        .cast("bigint").alias("n_exact_copies"))


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([primary_key_profile(df, name) for name, df in tables.items()])


def run_audit_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_primary_keys(_supplied(spark, base_dir))


def _pk_sql() -> str:
    parts = []
    for name in SUPPLIED_TABLES:
        pk = ", ".join(SPECS[name].primary_key)
        parts.append(
            f"SELECT '{name}' AS tabla, (SELECT count(*) FROM {name}) AS n_rows, "
            f"(SELECT count(*) FROM (SELECT {pk} FROM {name} GROUP BY ALL HAVING count(*) >= 2)) AS n_keys_repeated, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT {pk} FROM {name})) AS n_surplus, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_exact_copies")
    return "\nUNION ALL ".join(parts)


AUDIT_PRIMARY_KEYS_SQL = _pk_sql()


def foreign_key_orphans(child: DataFrame, parent: DataFrame, table: str, fk) -> DataFrame:
    """(fk, parent, n_orphans): child rows whose key, with no NULL column,
    finds no parent row."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.columns])
    keys = parent.select(*[F.col(p).alias(c) for c, p in zip(fk.columns, fk.parent_columns)]).distinct()
    orphans = child.select(*fk.columns).where(complete).join(keys, list(fk.columns), "left_anti")
    return orphans.agg(F.lit(fk.label(table)).alias("fk"), F.lit(fk.parent).alias("parent"),
                       F.count(F.lit(1)).alias("n_orphans"))


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared foreign key whose parent table is present."""
    frames = []
    for name, df in tables.items():
        for fk in SPECS[name].foreign_keys:
            if fk.parent in tables:
                frames.append(foreign_key_orphans(df, tables[fk.parent], name, fk))
    return _union(frames)


def run_audit_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_foreign_keys(_supplied(spark, base_dir))


def _fk_sql() -> str:
    parts = []
    for name in SUPPLIED_TABLES:
        for fk in SPECS[name].foreign_keys:
            if fk.parent not in SUPPLIED_TABLES:
                continue
            notnull = " AND ".join(f"c.{col} IS NOT NULL" for col in fk.columns)
            match = " AND ".join(f"p.{pc} = c.{cc}" for cc, pc in zip(fk.columns, fk.parent_columns))
            parts.append(f"SELECT '{fk.label(name)}' AS fk, '{fk.parent}' AS parent, count(*) AS n_orphans "
                         f"FROM {name} c WHERE {notnull} AND NOT EXISTS "
                         f"(SELECT 1 FROM {fk.parent} p WHERE {match})")
    return "\nUNION ALL ".join(parts)


AUDIT_FOREIGN_KEYS_SQL = _fk_sql()
