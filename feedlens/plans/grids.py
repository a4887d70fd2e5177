"""Integer grid job: parse headerless CSV lines into eleven int columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import fresh_dir
from feedlens.sources.tables import read_table

GRID_WIDTH = 11
# A cell is one or more ASCII digits.
CELL = r"^[0-9]+\z"


def parse_grid(lines: DataFrame, width: int = GRID_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Split ``(path, line_no, line)`` rows into valid grids and rejects.

    One trailing carriage return is dropped; blank lines are skipped.  A line
    is valid with exactly ``width`` cells, each digits only and fitting an
    int.  Returns ``(rows, quarantine)``; rejects carry a reason.
    """
    body = F.regexp_replace("line", r"\r\z", "")
    cells = lines.select(
        "path", "line_no", F.split(body, ",").alias("cells"), (body == "").alias("blank"))
    cells = cells.filter(~F.col("blank"))
    bad_cell = F.exists("cells", lambda c: ~c.rlike(CELL) | c.try_cast("int").isNull())
    reason = (F.when(F.size("cells") != width, F.format_string("expected %d cells, found %d", F.lit(width),
                                                                  F.size("cells")))
              .when(bad_cell, F.lit("empty or non-numeric cell")))
    checked = cells.withColumn("reason", reason)
    good = checked.filter(F.col("reason").isNull()).select(
        "path", "line_no", *[F.get("cells", i).cast("int").alias(f"c{i}") for i in range(width)])
    bad = checked.filter(F.col("reason").isNotNull()).select("path", "line_no", "reason")
    return good, bad


def grid_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid grid rows; invalid lines are written to a quarantine table."""
    good, bad = parse_grid(read_table(spark, data_dir, "grid_lines"))
    bad.write.mode("overwrite").parquet(fresh_dir(spark, "grid-quarantine"))
    return good


# Reference SQL (DuckDB) for the same result.
GRID_SCAN_SQL = r"""
WITH g AS (SELECT DISTINCT ON (path, line_no) path, line_no, line FROM grid_lines),
b AS (SELECT path, line_no, regexp_replace(line, '\r$', '') AS body FROM g),
c AS (SELECT path, line_no, string_split(body, ',') AS cells FROM b WHERE body <> '')
SELECT path, line_no, """ + ", ".join(f"cells[{i + 1}]::INT AS c{i}" for i in range(GRID_WIDTH)) + r"""
FROM c WHERE len(cells) = 11
  AND list_bool_and(list_transform(cells, lambda x: regexp_full_match(x, '[0-9]+')
                                   AND TRY_CAST(x AS BIGINT) <= 2147483647))"""
