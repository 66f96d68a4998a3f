"""Running a caller's SQL over DataFrames registered as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, statement: str, **views: DataFrame) -> DataFrame:
    """Register ``views`` (name -> DataFrame), plan ``statement`` and drop the views again.

    The result is lazy and stays valid: its plan refers to the DataFrames, not to the names. A
    temporary view of the caller's that has one of the names is put back.
    """
    taken = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    before = {name: spark.table(name) for name in views if name.lower() in taken}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(statement)
    finally:
        for name in views:
            if name in before:
                before[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
