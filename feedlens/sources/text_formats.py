"""Readers and writers for the plain-text layouts the jobs exchange.

* adjacency lines ``<user> <friend> <friend> ...`` (one user per line);
* stop-word files, one or more words per line;
* headerless integer CSV grids with CRLF line ends;
* a folder tree listed as files with their parent folder and size;
* mutual-friend pair lines ``<a>,<b><TAB><ids>``.

All of them are DataFrame reads and writes with explicit schemas; malformed
lines are kept apart rather than failing the job or being silently cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import parent_name

# One id: optional sign and digits.
ID = r"^-?[0-9]+\z"


def read_adjacency_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Adjacency lines as ``(user_id, friends)`` rows, plus rejected lines.

    Pieces are split on runs of spaces and tabs, so doubled spaces do not
    create empty ids; blank lines are skipped.  A line whose pieces are not
    all integer ids is rejected whole.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    pieces = lines.select("line", F.filter(F.split(F.trim(F.col("line")), r"[ \t]+"),
                                          lambda p: p != "").alias("ids"))
    pieces = pieces.filter(F.size("ids") > 0)
    ok = F.forall("ids", lambda p: p.rlike(ID))
    good = pieces.filter(ok).select(
        F.get("ids", 0).cast("bigint").alias("user_id"),
        F.transform(F.slice("ids", 2, F.greatest(F.size("ids") - 1, F.lit(0))),
                    lambda p: p.cast("bigint")).alias("friends"))
    bad = pieces.filter(~ok).select("line", F.lit("non-numeric id").alias("reason"))
    return good, bad


def read_stop_word_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw stop-word lines as a ``word`` column (split later by the stop set)."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def grid_schema(width: int = 11) -> T.StructType:
    """``c0 ... c<width-1>`` integer columns plus the corrupt-record column."""
    fields = [T.StructField(f"c{i}", T.IntegerType()) for i in range(width)]
    return T.StructType(fields + [T.StructField("_corrupt", T.StringType())])


def read_grid_csv(spark: SparkSession, path: str, width: int = 11) -> tuple[DataFrame, DataFrame]:
    """Headerless integer CSV files as typed rows, plus rejected lines.

    Lines with a wrong cell count or a non-integer cell land in the corrupt
    column (permissive mode) and are returned apart with their file.
    """
    df = (spark.read.schema(grid_schema(width))
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
          .option("ignoreTrailingWhiteSpace", "true")
          .csv(path)
          .withColumn("path", F.col("_metadata.file_path")))
    # an empty cell parses as null without marking the record corrupt
    valid = F.col("_corrupt").isNull() & F.greatest(
        *[F.col(f"c{i}").isNull().cast("int") for i in range(width)]).eqNullSafe(0)
    marked = df.withColumn("valid", valid).cache()
    good = marked.filter("valid").drop("_corrupt", "valid")
    bad = marked.filter(~F.col("valid")).select("path", F.col("_corrupt").alias("line"))
    return good, bad


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every visible file under ``root``: ``path, parent, n_bytes``.

    Only paths and sizes are selected from the binary-file source, so file
    contents are never read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.regexp_replace("path", "^file:", "").alias("path"), F.col("length").alias("n_bytes")))
    return files.select("path", parent_name(F.col("path")).alias("parent"), "n_bytes")


def write_pair_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` rows as text, keeping the frame's sort order across files."""
    lines.select("line").write.mode("overwrite").text(path)
