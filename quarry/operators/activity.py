"""Calendar activity reports over an event log ``(item_id, author, event, ts)``.

Three building blocks cover every report:

* :func:`count_by_period` - rows per day / week / month, optionally for one event and one year;
* :func:`leaders_by_period` - the authors with the most rows per period, ties kept;
* :func:`top_authors` - the k authors with the most rows, ties broken by name.

Event values are matched exactly (``'Opened'`` is not ``'opened'``), authors are compared
exactly and a null author is a group of its own. All reports are one scan with the event and
year filters pushed to Parquet, a partial (map-side) aggregation and one shuffle on the group
key; the leader reports add a ranked window that Spark plans as a per-partition group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates


def _filtered(df: DataFrame, event: str | None, year: int | None) -> DataFrame:
    if event is not None:
        df = df.filter(F.col("event") == F.lit(event))
    if year is not None:
        df = df.filter(dates.year_range(F.col("ts"), year))
    return df


def count_by_period(df: DataFrame, period: str, event: str | None = None, year: int | None = None,
                    count_col: str | None = None, with_event: bool = False) -> DataFrame:
    """Rows per period.

    ``count_col=None`` counts rows; a column name counts that column's non-null values (so a period
    whose rows all lack it shows 0). With ``with_event`` the event name is returned as a column.
    """
    name, key = dates.period(period, F.col("ts"))
    n = F.count(F.lit(1)) if count_col is None else F.count(F.col(count_col))
    grouped = _filtered(df, event, year).groupBy(key.alias(name)).agg(n.alias("n"))
    if with_event:
        grouped = grouped.select(F.lit(event).alias("event"), name, "n")
    return grouped


def counts_by_event_and_day(df: DataFrame) -> DataFrame:
    """Rows per exact event value and calendar day, one pass over the log."""
    return (df.groupBy(F.col("event"), dates.day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))


def leaders_by_period(df: DataFrame, period: str, event: str = "discussed") -> DataFrame:
    """For each period, every author whose row count equals the period's maximum."""
    name, key = dates.period(period, F.col("ts"))
    counts = (df.filter(F.col("event") == F.lit(event))
              .groupBy(key.alias(name), F.col("author"))
              .agg(F.count(F.lit(1)).alias("n")))
    ranked = Window.partitionBy(name).orderBy(F.col("n").desc())
    return (counts.withColumn("_rank", F.rank().over(ranked))
            .filter(F.col("_rank") == 1)
            .select(name, "author", "n"))


def top_authors(df: DataFrame, event: str, year: int | None = None, k: int = 1) -> DataFrame:
    """The ``k`` authors with the most ``event`` rows; ties go to the smaller name, null last."""
    counts = (_filtered(df, event, year)
              .groupBy("author").agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.col("n").desc(), F.col("author").asc_nulls_last()).limit(k)


# The ten reports of the activity suite: name -> function of the activity DataFrame.
def daily_opened(df: DataFrame) -> DataFrame:
    return count_by_period(df, "day", "opened", with_event=True)


def daily_discussed(df: DataFrame) -> DataFrame:
    return count_by_period(df, "day", "discussed", with_event=True)


def leaders_by_month_of_year(df: DataFrame) -> DataFrame:
    return leaders_by_period(df, "month_of_year", "discussed")


def leaders_by_month(df: DataFrame) -> DataFrame:
    return leaders_by_period(df, "year_month", "discussed")


def leaders_by_week(df: DataFrame) -> DataFrame:
    return leaders_by_period(df, "week", "discussed")


def leaders_by_year(df: DataFrame) -> DataFrame:
    return leaders_by_period(df, "year", "discussed")


def weekly_opened(df: DataFrame) -> DataFrame:
    return count_by_period(df, "week", "opened", count_col="item_id")


def monthly_merged(df: DataFrame, year: int = 2010) -> DataFrame:
    return count_by_period(df, "month_year", "merged", year=year)


def monthly_merged_by_number(df: DataFrame, year: int = 2010) -> DataFrame:
    return count_by_period(df, "month_of_year", "merged", year=year)


def daily_activity(df: DataFrame) -> DataFrame:
    return count_by_period(df, "day", count_col="item_id")


def top_author_of_year(df: DataFrame, year: int = 2011) -> DataFrame:
    return top_authors(df, "opened", year, k=1)


REPORTS = {
    "daily_opened": daily_opened,
    "daily_discussed": daily_discussed,
    "leaders_by_month_of_year": leaders_by_month_of_year,
    "leaders_by_month": leaders_by_month,
    "leaders_by_week": leaders_by_week,
    "weekly_opened": weekly_opened,
    "monthly_merged": monthly_merged,
    "monthly_merged_by_number": monthly_merged_by_number,
    "daily_activity": daily_activity,
    "top_author_of_year": top_author_of_year,
}


# ------------------------------------------------------------------ the suite from one pre-aggregate
def daily_base(df: DataFrame) -> DataFrame:
    """``(event, day, author, rows, items)``: the one pre-aggregate every report can be derived from.

    All report periods (day, Monday week, month, year) are functions of the day, so one scan and
    one map-side combined aggregation replace ten scans of the raw log.
    """
    return (df.groupBy("event", dates.day(F.col("ts")).alias("day"), "author")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("item_id").alias("items")))


def _period_sum(base: DataFrame, period: str, weight: str, event: str | None = None, year: int | None = None,
                with_event: bool = False) -> DataFrame:
    name, key = dates.period(period, F.col("day"))
    b = base if event is None else base.filter(F.col("event") == F.lit(event))
    if year is not None:
        b = b.filter((F.col("day") >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) &
                     (F.col("day") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))
    out = b.groupBy(key.alias(name)).agg(F.sum(weight).cast("long").alias("n"))
    return out.select(F.lit(event).alias("event"), name, "n") if with_event else out


def _leaders_from_base(base: DataFrame, period: str) -> DataFrame:
    name, key = dates.period(period, F.col("day"))
    counts = (base.filter(F.col("event") == F.lit("discussed"))
              .groupBy(key.alias(name), "author").agg(F.sum("rows").cast("long").alias("n")))
    ranked = Window.partitionBy(name).orderBy(F.col("n").desc())
    return counts.withColumn("_rank", F.rank().over(ranked)).filter(F.col("_rank") == 1).select(name, "author", "n")


def reports_from_base(base: DataFrame) -> dict[str, DataFrame]:
    """The ten calendar reports computed from :func:`daily_base`."""
    top = (base.filter((F.col("event") == F.lit("opened")) & (F.year("day") == F.lit(2011)))
           .groupBy("author").agg(F.sum("rows").cast("long").alias("n"))
           .orderBy(F.col("n").desc(), F.col("author").asc_nulls_last()).limit(1))
    return {
        "daily_opened": _period_sum(base, "day", "rows", "opened", with_event=True),
        "daily_discussed": _period_sum(base, "day", "rows", "discussed", with_event=True),
        "leaders_by_month_of_year": _leaders_from_base(base, "month_of_year"),
        "leaders_by_month": _leaders_from_base(base, "year_month"),
        "leaders_by_week": _leaders_from_base(base, "week"),
        "weekly_opened": _period_sum(base, "week", "items", "opened"),
        "monthly_merged": _period_sum(base, "month_year", "rows", "merged", year=2010),
        "monthly_merged_by_number": _period_sum(base, "month_of_year", "rows", "merged", year=2010),
        "daily_activity": _period_sum(base, "day", "items"),
        "top_author_of_year": top,
    }


def leaders_by_day(df: DataFrame) -> DataFrame:
    return leaders_by_period(df, "day", "discussed")


def author_profile(df: DataFrame) -> DataFrame:
    """Rows per author and exact event value, with the author's first and last active day.

    An author has few event values, so the window over the counts sees a few rows per author.
    """
    day = dates.day(F.col("ts"))
    counts = df.groupBy("author", "event").agg(F.count(F.lit(1)).alias("n"), F.min(day).alias("_first"), F.max(day).alias("_last"))
    author = Window.partitionBy("author")
    return counts.select("author", "event", "n", F.min("_first").over(author).alias("first_day"),
                         F.max("_last").over(author).alias("last_day"))


def lifecycles(df: DataFrame) -> DataFrame:
    """Each item from its first ``opened`` to its first ``merged`` row, with its discussion and authors."""
    at = lambda event: F.min(F.when(F.col("event") == event, F.col("ts")))
    items = df.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        at("opened").alias("opened_at"), at("merged").alias("merged_at"),
        F.count_if(F.col("event") == "discussed").alias("n_discussed"), F.count_distinct("author").alias("n_authors"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col("merged_at")) / F.lit(1e6)
    return items.select("item_id", "opened_at", "merged_at", seconds.alias("merge_seconds"), "n_discussed", "n_authors")
