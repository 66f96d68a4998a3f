"""Activity-report jobs over the ``pr_events`` table of a data folder.

Each job takes ``(spark, base_dir)`` and returns a lazy DataFrame. The ``*_SQL`` constants state
the same reports in portable SQL over a view named ``pr_events``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity as ops
from ..session import cut_lineage, scratch_dir
from ..sources.sql import run_sql
from ..sources.tables import read_activity

# The daily activity report in Spark SQL, the default statement of sql_view_query.
DAILY_ACTIVITY_SPARK_SQL = "SELECT to_date(ts) AS day, count(item_id) AS n FROM pr_events GROUP BY to_date(ts)"


def daily_opened(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opened events per calendar day."""
    return ops.daily_opened(read_activity(spark, base_dir))


def daily_discussed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discussed events per calendar day."""
    return ops.daily_discussed(read_activity(spark, base_dir))


def leaders_by_month_of_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top discussers per month number, all years pooled, ties kept."""
    return ops.leaders_by_month_of_year(read_activity(spark, base_dir))


def leaders_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top discussers per calendar month (``yyyy-MM``), ties kept."""
    return ops.leaders_by_month(read_activity(spark, base_dir))


def leaders_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top discussers per Monday-start week, ties kept."""
    return ops.leaders_by_week(read_activity(spark, base_dir))


def leaders_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top discussers per calendar year, ties kept."""
    return ops.leaders_by_year(read_activity(spark, base_dir))


def weekly_opened(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opened events carrying an item id, per Monday-start week."""
    return ops.weekly_opened(read_activity(spark, base_dir))


def monthly_merged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged events per month of 2010, labelled ``MM-yyyy``."""
    return ops.monthly_merged(read_activity(spark, base_dir), 2010)


def monthly_merged_by_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged events per month number of 2010."""
    return ops.monthly_merged_by_number(read_activity(spark, base_dir), 2010)


def daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of every type carrying an item id, per calendar day."""
    return ops.daily_activity(read_activity(spark, base_dir))


def top_author_of_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one author with the most opened events in 2011, ties broken by name."""
    return ops.top_author_of_year(read_activity(spark, base_dir), 2011)


def daily_counts_by_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exact event value and day: the table behind the per-event daily reports."""
    return ops.counts_by_event_and_day(read_activity(spark, base_dir))


DAILY_OPENED_SQL = """
SELECT 'opened' AS event, CAST(ts AS DATE) AS day, count(*) AS n
FROM pr_events WHERE event = 'opened' GROUP BY CAST(ts AS DATE)
"""

DAILY_DISCUSSED_SQL = """
SELECT 'discussed' AS event, CAST(ts AS DATE) AS day, count(*) AS n
FROM pr_events WHERE event = 'discussed' GROUP BY CAST(ts AS DATE)
"""

LEADERS_BY_MONTH_OF_YEAR_SQL = """
WITH c AS (SELECT CAST(month(ts) AS INTEGER) AS month, author, count(*) AS n
           FROM pr_events WHERE event = 'discussed' GROUP BY 1, 2)
SELECT month, author, n FROM c QUALIFY n = max(n) OVER (PARTITION BY month)
"""

LEADERS_BY_MONTH_SQL = """
WITH c AS (SELECT strftime(ts, '%Y-%m') AS year_month, author, count(*) AS n
           FROM pr_events WHERE event = 'discussed' GROUP BY 1, 2)
SELECT year_month, author, n FROM c QUALIFY n = max(n) OVER (PARTITION BY year_month)
"""

LEADERS_BY_WEEK_SQL = """
WITH c AS (SELECT CAST(date_trunc('week', ts) AS DATE) AS week, author, count(*) AS n
           FROM pr_events WHERE event = 'discussed' GROUP BY 1, 2)
SELECT week, author, n FROM c QUALIFY n = max(n) OVER (PARTITION BY week)
"""

LEADERS_BY_YEAR_SQL = """
WITH c AS (SELECT CAST(year(ts) AS INTEGER) AS year, author, count(*) AS n
           FROM pr_events WHERE event = 'discussed' GROUP BY 1, 2)
SELECT year, author, n FROM c QUALIFY n = max(n) OVER (PARTITION BY year)
"""

WEEKLY_OPENED_SQL = """
SELECT CAST(date_trunc('week', ts) AS DATE) AS week, count(item_id) AS n
FROM pr_events WHERE event = 'opened' GROUP BY 1
"""

MONTHLY_MERGED_SQL = """
SELECT strftime(ts, '%m-%Y') AS month_label, count(*) AS n
FROM pr_events
WHERE event = 'merged' AND ts >= TIMESTAMP '2010-01-01' AND ts < TIMESTAMP '2011-01-01'
GROUP BY 1
"""

MONTHLY_MERGED_BY_NUMBER_SQL = """
SELECT CAST(month(ts) AS INTEGER) AS month, count(*) AS n
FROM pr_events
WHERE event = 'merged' AND ts >= TIMESTAMP '2010-01-01' AND ts < TIMESTAMP '2011-01-01'
GROUP BY 1
"""

DAILY_ACTIVITY_SQL = """
SELECT CAST(ts AS DATE) AS day, count(item_id) AS n FROM pr_events GROUP BY 1
"""

TOP_AUTHOR_OF_YEAR_SQL = """
SELECT author, count(*) AS n FROM pr_events
WHERE event = 'opened' AND ts >= TIMESTAMP '2011-01-01' AND ts < TIMESTAMP '2012-01-01'
GROUP BY author ORDER BY n DESC, author ASC NULLS LAST LIMIT 1
"""

DAILY_COUNTS_BY_EVENT_SQL = """
SELECT event, CAST(ts AS DATE) AS day, count(*) AS n FROM pr_events GROUP BY 1, 2
"""


def activity_report_suite(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All ten calendar reports in one job, each written to ``<out_dir>/<report>``.

    The log is scanned once into a per-(event, day, author) pre-aggregate, which is materialised
    and feeds every report. Returns ``(report, rows)`` counted from the written outputs.
    """
    out = (out_dir or scratch_dir(spark, "activity-reports")).rstrip("/")
    base = cut_lineage(ops.daily_base(read_activity(spark, base_dir)))
    summary = None
    for name, report in ops.reports_from_base(base).items():
        report.write.mode("overwrite").parquet(f"{out}/{name}")
        written = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows")
        summary = written if summary is None else summary.unionByName(written)
    return summary


def sql_view_query(spark: SparkSession, base_dir: str, statement: str = DAILY_ACTIVITY_SPARK_SQL) -> DataFrame:
    """Run a SQL statement over ``pr_events`` registered as a temporary view, then drop the view."""
    return run_sql(spark, statement, pr_events=read_activity(spark, base_dir))


def leaders_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each calendar day, the authors with the most discussed events, ties kept."""
    return ops.leaders_by_day(read_activity(spark, base_dir))


def author_event_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author, rows of each event type and the first and last day active."""
    return ops.author_profile(read_activity(spark, base_dir))


def pull_request_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pull request's opening, merge, time between them, discussion and number of authors."""
    return ops.lifecycles(read_activity(spark, base_dir))
