"""Batch loading of the raw museum tables with quarantine.

Each table is read, cast to its declared types and reduced to distinct rows.
Every row is then judged against the declared rules in order and takes the
first it breaks:

``bad_type``      a value that does not convert to the declared type
``null_value``    NULL in a NOT NULL column
``too_long``      text longer than its declared width, in code points
``bad_value``     a value outside the declared list or range (NULL passes)
``duplicate_key`` another distinct row has the same primary key and sorts
                  before it by all columns ascending, NULLs first
``orphan``        a foreign key, with no NULL column, finds no parent row
                  in the parent table as supplied

Clean rows are written as a snapshot per table, quarantined rows with the
table name and reason. Each table is shuffled once, on its primary key:
that one exchange removes exact copies and ranks the distinct rows sharing a
key.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.session import new_run_dir
from vitrina.sources.specs import SPECS, SUPPLIED_TABLES, TableSpec
from vitrina.sources.tables import read_table, typed_load

RULE_ORDER = ("bad_type", "null_value", "too_long", "bad_value", "duplicate_key", "orphan")


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def null_violation(spec: TableSpec) -> Column:
    return _any([F.col(c.name).isNull() for c in spec.columns if not c.nullable])


def width_violation(spec: TableSpec) -> Column:
    return _any([F.coalesce(F.char_length(c.name) > c.width, F.lit(False))
                 for c in spec.columns if c.width is not None])


def domain_violation(spec: TableSpec) -> Column:
    conds = [F.coalesce(~F.col(col).isin(*vals), F.lit(False)) for col, vals in spec.value_lists.items()]
    conds += [F.coalesce(~F.col(col).between(lo, hi), F.lit(False))
              for col, (lo, hi) in spec.value_ranges.items()]
    return _any(conds)


def judge_table(name: str, raw: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct typed rows of table ``name`` with a ``reason`` column (NULL
    for clean rows). ``parents`` maps table names to raw parent tables."""
    spec = SPECS[name]
    cols = spec.column_names
    # One shuffle on the primary key serves the removal of exact copies (the
    # key is part of the row), the ranking of distinct rows within each key
    # and nothing else: no join back to a per-key aggregate.
    rows = (typed_load(raw, spec, with_type_errors=True)
            .repartition(*spec.primary_key).distinct())
    by_row = Window.partitionBy(*spec.primary_key).orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    rows = rows.withColumn("_rank", F.row_number().over(by_row))
    orphan_flags = []
    for i, fk in enumerate(spec.foreign_keys):
        if fk.parent not in parents:
            continue
        flag = f"_fk{i}"
        parent_keys = (typed_load(parents[fk.parent], SPECS[fk.parent])
                       .select(*[F.col(p).alias(c) for c, p in zip(fk.columns, fk.parent_columns)])
                       .where(_all_not_null(fk.columns)).distinct()
                       .withColumn(flag, F.lit(True)))
        rows = rows.join(parent_keys, list(fk.columns), "left")
        orphan_flags.append(_all_not_null(fk.columns) & F.col(flag).isNull())
    reason = (F.when(F.col("_bad_type").isNotNull(), F.lit("bad_type"))
              .when(null_violation(spec), F.lit("null_value"))
              .when(width_violation(spec), F.lit("too_long"))
              .when(domain_violation(spec), F.lit("bad_value"))
              .when(F.col("_rank") > 1, F.lit("duplicate_key"))
              .when(_any(orphan_flags), F.lit("orphan")))
    return rows.select(*cols, reason.alias("reason"))


def _all_not_null(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _load_one(name: str, raw: DataFrame, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    judged = judge_table(name, raw, tables).persist(StorageLevel.DISK_ONLY)
    try:
        (judged.where(F.col("reason").isNull()).drop("reason")
         .write.mode("overwrite").parquet(f"{out_dir}/clean/{name}"))
        (judged.where(F.col("reason").isNotNull()).withColumn("tabla", F.lit(name))
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}"))
    finally:
        judged.unpersist()
    return (raw.sparkSession.read.parquet(f"{out_dir}/quarantine/{name}")
            .groupBy("tabla", "reason").agg(F.count(F.lit(1)).alias("n_rows")))


def load_museum_tables(tables: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> DataFrame:
    """Judge, then write ``<out_dir>/clean/<table>`` and
    ``<out_dir>/quarantine/<table>`` for every table; returns
    (tabla, reason, n_rows) counted from the written quarantine.

    Tables are independent, so up to ``parallel`` of them are submitted as
    concurrent Spark jobs; the scheduler shares the executors among them.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(lambda item: _load_one(item[0], item[1], tables, out_dir),
                               tables.items()))
    return reduce(DataFrame.unionByName, counts)


def run_load_museum_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "load_museum_tables")
    return load_museum_tables({n: read_table(spark, base_dir, n) for n in SUPPLIED_TABLES}, out)


def _load_sql() -> str:
    parts = []
    for name in SUPPLIED_TABLES:
        spec = SPECS[name]
        typed = ", ".join(f"TRY_CAST({c.name} AS {_duck_type(c.type)}) AS {c.name}" for c in spec.columns)
        order = ", ".join(f"{c} ASC NULLS FIRST" for c in spec.column_names)
        pk = ", ".join(spec.primary_key)
        nulls = " OR ".join(f"{c.name} IS NULL" for c in spec.columns if not c.nullable) or "FALSE"
        widths = " OR ".join(f"coalesce(length({c.name}) > {c.width}, FALSE)"
                             for c in spec.columns if c.width) or "FALSE"
        doms = [f"coalesce({col} NOT IN ({', '.join(repr(v) for v in vals)}), FALSE)"
                for col, vals in spec.value_lists.items()]
        doms += [f"coalesce({col} NOT BETWEEN {lo} AND {hi}, FALSE)"
                 for col, (lo, hi) in spec.value_ranges.items()]
        orphans = []
        for fk in spec.foreign_keys:
            if fk.parent not in SUPPLIED_TABLES:
                continue
            notnull = " AND ".join(f"k.{c} IS NOT NULL" for c in fk.columns)
            match = " AND ".join(f"p.{pc} = k.{cc}" for cc, pc in zip(fk.columns, fk.parent_columns))
            orphans.append(f"({notnull} AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE {match}))")
        parts.append(f"""
SELECT '{name}' AS tabla, reason, count(*) AS n_rows FROM (
  SELECT CASE WHEN {nulls} THEN 'null_value' WHEN {widths} THEN 'too_long'
              WHEN {' OR '.join(doms) or 'FALSE'} THEN 'bad_value' WHEN rn > 1 THEN 'duplicate_key'
              WHEN {' OR '.join(orphans) or 'FALSE'} THEN 'orphan' END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY {pk} ORDER BY {order}) AS rn
        FROM (SELECT DISTINCT {typed} FROM {name})) k)
WHERE reason IS NOT NULL GROUP BY 2""")
    return "\nUNION ALL".join(parts)


def _duck_type(t: str) -> str:
    return {"bigint": "BIGINT", "date": "DATE", "timestamp_ntz": "TIMESTAMP", "string": "VARCHAR",
            "decimal(18,2)": "DECIMAL(18,2)"}[t]


LOAD_MUSEUM_TABLES_SQL = _load_sql()
