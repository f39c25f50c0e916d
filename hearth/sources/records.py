"""CSV files as whole records, read in parallel however large a file is.

A line break inside quotes belongs to its field, so whether a line begins a record depends on all
quotes before it in the file. Each line is therefore described by what it does to
either state, inside or outside quotes; these effects are combined along each split of a file, and
then along the splits. So every task finds its records without reading from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPLIT = ["file", "block"]


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, block, id, line``: each line with its file, the start of its split and its order within that split."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))


def _open_at_end(text: Column) -> Column:
    """Whether a line without doubled quotes that begins outside quotes ends inside them. Only a field's first character opens quotes."""
    return F.regexp_replace(text, '(^|,)"[^"]*"', "$1-").rlike('(^|,)"')


def with_effects(lines: DataFrame) -> DataFrame:
    """``lines`` with ``from_outside`` and ``from_inside``: whether quotes are open after the line if they are closed or open before it."""
    single = F.replace("line", F.lit('""'), F.lit(""))
    closed = F.concat(F.lit("-"), F.substr(single, F.instr(single, '"') + 1))
    quoted = F.contains("line", F.lit('"'))
    return lines.withColumns({"from_outside": quoted & _open_at_end(single),
                              "from_inside": ~F.contains(single, F.lit('"')) | _open_at_end(closed)})


def _with_state_before(rows: DataFrame, by: list[str], order: str) -> DataFrame:
    """``rows`` with ``if_outside`` and ``if_inside``: whether quotes are open before a row, for either state before the first of its group.

    A row that leaves both states the same settles the state; since then only changes count.
    """
    upto = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    changes = F.coalesce(F.sum(F.when(F.col("from_outside") & ~F.col("from_inside"), 1).otherwise(0)).over(upto), F.lit(0))
    settled = F.when(F.col("from_outside") == F.col("from_inside"), F.struct(F.col("from_outside").alias("open"), F.col("changes").alias("changes")))
    since = rows.withColumn("changes", changes).withColumn("settled", F.last(settled, ignorenulls=True).over(upto))
    state = lambda first: F.when(F.col("settled").isNull(), (F.col("changes") % 2 == 1) != F.lit(first)).otherwise(
        F.col("settled.open") != ((F.col("changes") - F.col("settled.changes")) % 2 == 1))
    return since.withColumns({"if_outside": state(False), "if_inside": state(True)}).drop("changes", "settled")


def whole_records(lines: DataFrame, header: bool = False) -> DataFrame:
    """``record``: the text of each CSV record of ``lines``, less blank lines and, with ``header``, each file's first record."""
    states = _with_state_before(with_effects(lines), SPLIT, "id")
    after = lambda before: F.when(F.col(before), F.col("from_inside")).otherwise(F.col("from_outside"))
    splits = states.groupBy(*SPLIT).agg(F.max_by(after("if_outside"), "id").alias("from_outside"), F.max_by(after("if_inside"), "id").alias("from_inside"))
    starts = _with_state_before(splits, ["file"], "block").select(*SPLIT, F.col("if_outside").alias("split_open"))
    known = states.join(starts, SPLIT).withColumn("open", F.when(F.col("split_open"), F.col("if_inside")).otherwise(F.col("if_outside")))
    blank = F.col("line").rlike(r"^\s*$")
    first = F.min(F.when(~blank, F.col("id"))).over(Window.partitionBy(*SPLIT))
    known = known.withColumns({"left_open": after("open"), "is_header": (F.col("block") == 0) & (F.col("id") == first) if header else F.lit(False)})
    single = known.where(~F.col("open") & ~F.col("left_open") & ~blank & ~F.col("is_header")).select(F.col("line").alias("record"))

    # lines of records that span several: each belongs to the last record begun before it, maybe in an earlier split
    place = F.struct("block", "id")
    parts = known.where(F.col("open") | F.col("left_open")).withColumn("begun", F.when(~F.col("open"), F.struct("block", "id", "is_header")))
    within = Window.partitionBy(*SPLIT).orderBy("id")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.groupBy(*SPLIT).agg(F.max("begun").alias("last")).select(*SPLIT, F.last("last", ignorenulls=True).over(before).alias("carried"))
    owned = parts.withColumn("begun", F.last("begun", ignorenulls=True).over(within)).join(carried, SPLIT).withColumn("begun", F.coalesce("begun", "carried"))
    joined = owned.groupBy("file", "begun").agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "line"))).alias("lines"))
    several = joined.where(~F.col("begun.is_header")).select(F.array_join(F.col("lines.line"), "\n").alias("record"))
    return single.unionByName(several).select(F.regexp_replace("record", "\r$", "").alias("record"))


def has_broken_lines(lines: DataFrame) -> bool:
    """Whether any field holds a line break, so that some record spans several lines."""
    return not with_effects(lines).where("from_outside").isEmpty()
