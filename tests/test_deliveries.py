"""CSV deliveries and exports with everything that quoting is for; records published and read back."""

from __future__ import annotations

import datetime as dt
from quarry.sources.sql import run_sql

AUTHORS = ["", None, 'say "hi", ok', "two\nlines", "back\\slash", " blanks ", '"', "a,b"]


def delivered(tmp_path):
    """One file as another system writes it: text quoted, quotes doubled, nulls empty."""
    folder = tmp_path / "in"
    folder.mkdir()
    quote = lambda a: "" if a is None else '"' + a.replace('"', '""') + '"'
    lines = [f'{i},{quote(a)},"opened",2011-03-04 05:06:07.{"123456"[: i % 6 + 1]}\n' for i, a in enumerate(AUTHORS)]
    (folder / "part.csv").write_text("".join(lines) + 'x17,"kim","opened",2011-03-04 05:06:07\n')
    return str(folder)


def expected(i):
    micros = int("123456"[: i % 6 + 1].ljust(6, "0"))
    return (i, AUTHORS[i], "opened", dt.datetime(2011, 3, 4, 5, 6, 7, micros))


def test_sql_over_views_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("mine")
    assert run_sql(spark, "SELECT count(*) AS n FROM mine", mine=spark.range(5)).first().n == 5
    assert spark.table("mine").count() == 3
    spark.catalog.dropTempView("mine")
