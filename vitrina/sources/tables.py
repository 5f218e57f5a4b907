"""Table scans.

Tables are Parquet datasets named ``<base>/<table>.parquet``. Reads are lazy,
so Catalyst prunes columns and pushes filters into the scan; callers select
only what they use.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources.specs import SPECS, TableSpec


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table as stored."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def typed_columns(df: DataFrame, spec: TableSpec) -> list[Column]:
    """Declared columns in declared order and type.

    A column the source lacks becomes NULL of its type; a value that does not
    convert becomes NULL (``try_cast``) and is caught by ``bad_type``.
    """
    present = set(df.columns)
    out = []
    for c in spec.columns:
        if c.name in present:
            out.append(F.col(c.name).try_cast(c.type).alias(c.name))
        else:
            out.append(F.lit(None).cast(c.type).alias(c.name))
    return out


def typed_load(df: DataFrame, spec: TableSpec, with_type_errors: bool = False) -> DataFrame:
    """Project a raw table onto its declared schema.

    With ``with_type_errors`` an extra ``_bad_type`` column names the first
    column whose non-NULL value could not be converted.
    """
    typed = typed_columns(df, spec)
    if not with_type_errors:
        return df.select(*typed)
    present = set(df.columns)
    checks = [
        F.when(F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.type).isNull(),
               F.lit(c.name))
        for c in spec.columns if c.name in present
    ]
    bad = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    return df.select(*typed, bad.alias("_bad_type"))


def load_spec_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a table and cast it to its declared types."""
    return typed_load(read_table(spark, base_dir, name), SPECS[name])


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder with a fixed schema; empty if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
