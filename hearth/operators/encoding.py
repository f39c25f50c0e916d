"""Category indexing, one-hot encoding and design matrices.

Levels are numbered by descending row count, ties by ascending text (code-point
order), which is the order Spark's ``StringIndexer`` uses by default. The level
table is computed with one shuffle over all feature columns at once. In long form, one row per
sale and column, the levels are joined to the rows from a stored table and may be any number.
Model features are vectors as wide as there are levels, so for these the number is checked
against ``MAX_LEVELS`` before the levels are handed to the executors inside a ``StringIndexerModel``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.profiling import level_counts, stack_columns
from hearth.session import scratch_path

# Upper bound on the levels of all encoded columns together: a one-hot block wider
# than this is not a usable model feature and would not fit a broadcast.
MAX_LEVELS = 1_000_000


def category_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, level, level_index, n_rows`` for every distinct value of ``cols``.

    Rows are counted per level with map-side partial counts; the numbering
    window then holds one row per distinct level of a column (not per sale), so
    its size is the column's cardinality, which ``MAX_LEVELS`` bounds wherever
    the levels feed a model.
    """
    w = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("level").asc())
    return level_counts(df, cols).withColumn("level_index", (F.row_number().over(w) - 1).cast("int"))


def collect_levels(levels: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Ordered level lists per column from a ``category_levels`` table (size-checked).

    The levels are counted before they are fetched, so an unexpectedly wide
    column fails fast instead of flooding the driver.
    """
    levels = levels.select("column_name", "level", "level_index").cache()
    n = levels.count()
    if n > MAX_LEVELS:
        levels.unpersist()
        raise ValueError(f"{n} category levels exceed the limit of {MAX_LEVELS}")
    rows = levels.collect()
    levels.unpersist()
    out: dict[str, list[str]] = {c: [] for c in cols}
    for row in sorted(rows, key=lambda r: (r["column_name"], r["level_index"])):
        out[row["column_name"]].append(row["level"])
    return out


def learn_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Index every column of ``cols`` over ``df`` and return the ordered levels."""
    return collect_levels(category_levels(df, cols), cols)


def indexer(levels: Mapping[str, list[str]], cols: Sequence[str], suffix: str = "_encoded",
            handle_invalid: str = "error") -> PipelineModel:
    """Fitted string indexers for ``cols`` built from known levels (no data pass).

    One single-column ``StringIndexerModel`` per column; their lookups fuse into
    one projection when the plan runs.
    """
    return PipelineModel([
        StringIndexerModel.from_labels(list(levels[c]), inputCol=c, outputCol=c + suffix,
                                       handleInvalid=handle_invalid)
        for c in cols
    ])


def index_categories(df: DataFrame, levels: Mapping[str, list[str]], cols: Sequence[str],
                     suffix: str = "_encoded", handle_invalid: str = "error") -> DataFrame:
    """Add ``<col><suffix>`` (double) holding each value's level index."""
    return indexer(levels, cols, suffix, handle_invalid).transform(df)


def one_hot(df: DataFrame, cols: Sequence[str], in_suffix: str = "_encoded",
            out_suffix: str = "_encoded2") -> DataFrame:
    """Add sparse indicator vectors ``<col><out_suffix>`` from index columns, dropping the last level.

    The encoder reads the category counts from the index columns' metadata, so
    fitting it does not scan the data.
    """
    several, single = by_levels(df, [c + in_suffix for c in cols])
    names = {c + in_suffix: c + out_suffix for c in cols}
    if several:
        enc = OneHotEncoder(inputCols=several, outputCols=[names[c] for c in several], dropLast=True)
        df = enc.fit(df).transform(df)
    return df.withColumns({names[c]: array_to_vector(F.array().cast("array<double>")) for c in single})


def by_levels(df: DataFrame, index_cols: Sequence[str]) -> tuple[list[str], list[str]]:
    """Index columns with several levels, and those with one, whose indicator has no slot.

    The levels are read from the metadata that a string indexer leaves.
    """
    counts = {c: len(df.schema[c].metadata.get("ml_attr", {}).get("vals", [None, None])) for c in index_cols}
    return [c for c in index_cols if counts[c] > 1], [c for c in index_cols if counts[c] <= 1]


def level_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, level, level_index, n_levels`` of every distinct value of ``cols``, as a stored table.

    Its size is then known, so that Spark sends a small one to every executor and joins a large
    one by its levels, splitting those that many rows have.
    """
    path = scratch_path(df.sparkSession, "levels")
    n_levels = F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int")
    category_levels(df, cols).withColumn("n_levels", n_levels).drop("n_rows").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def one_hot_long(df: DataFrame, levels: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """One row per input row and column: vector ``size`` and ``active_index`` (null for the last level).

    ``levels`` is a ``level_table``; values that it lacks, nulls included, give no row.
    """
    size = F.col("n_levels") - 1
    return stack_columns(df, cols, keep=[key]).join(levels, ["column_name", "level"]).select(
        key, "column_name", size.alias("size"), F.when(F.col("level_index") < size, F.col("level_index")).alias("active_index"))


def block_starts(levels: DataFrame, cols: Sequence[str], n_numeric: int) -> tuple[dict[str, int], int]:
    """First slot of each one-hot block after ``n_numeric`` leading slots, and the total width; the last level of each has no slot."""
    sizes = {r["column_name"]: r["n_levels"] for r in levels.select("column_name", "n_levels").distinct().collect()}
    starts, at = {}, n_numeric
    for c in cols:
        starts[c] = at
        at += max(0, sizes.get(c, 0) - 1)
    return starts, at


def _level_slots(levels: DataFrame, starts: Mapping[str, int]) -> DataFrame:
    """``column_name, level, slot`` of every level that has a slot."""
    start = F.coalesce(*[F.when(F.col("column_name") == c, F.lit(at)) for c, at in starts.items()])
    return levels.where(F.col("level_index") < F.col("n_levels") - 1).select("column_name", "level", (start + F.col("level_index")).alias("slot")).where("slot is not null")


def design_matrix_long(df: DataFrame, levels: DataFrame, key: str, label: str, numeric: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Non-zero slots of each row's feature vector: ``key, label_index, width, slot, value``.

    Slots follow formula order: the numeric columns, then one block per
    categorical column (dropping its last level). Zero numeric values give no row.
    ``levels`` is a ``level_table`` of ``cols`` and ``label``.
    """
    starts, width = block_starts(levels, cols, len(numeric))
    classes = levels.where(F.col("column_name") == label).select(F.col("level").alias("_label"), F.col("level_index").alias("label_index"))
    rows = df.join(classes, F.col(label) == F.col("_label")).withColumn("width", F.lit(width))
    kept = [key, "label_index", "width"]
    numbers = F.array(*[F.struct(F.lit(j).alias("slot"), F.col(c).cast("double").alias("value")) for j, c in enumerate(numeric)])
    of_numbers = rows.select(*kept, F.explode(numbers).alias("_s")).select(*kept, "_s.slot", "_s.value").where("value != 0")
    of_levels = stack_columns(rows, cols, keep=kept).join(_level_slots(levels, starts), ["column_name", "level"]).select(*kept, "slot", F.lit(1.0).alias("value"))
    return of_numbers.unionByName(of_levels)


def slot_map(levels: DataFrame, numeric: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``slot, source_column, level`` for every slot of the design matrix."""
    starts, _ = block_starts(levels, cols, len(numeric))
    numbers = levels.sparkSession.createDataFrame([(j, c, None) for j, c in enumerate(numeric)], "slot int, source_column string, level string")
    return numbers.unionByName(_level_slots(levels, starts).select("slot", F.col("column_name").alias("source_column"), "level"))


def assemble_features(df: DataFrame, levels: Mapping[str, list[str]], numeric: Sequence[str],
                      cols: Sequence[str], out: str = "features", unseen: str = "error") -> DataFrame:
    """Index, one-hot encode and assemble ``numeric + cols`` into the sparse vector ``out``.

    With ``unseen="keep"`` every learned level gets a slot and a value never seen
    when the levels were learned gives an all-zero block; with ``"error"`` the
    last level is dropped, as the encoder does by default.
    """
    indexed = index_categories(df, levels, cols, "__idx", handle_invalid=unseen)
    # With "keep" the indexer gives an unseen value the extra index n (one past the
    # learned levels); dropping that last category makes its block all zeros.
    # A column with one level has no slot, so it is left out.
    several, _ = by_levels(indexed, [c + "__idx" for c in cols])
    blocks = [c.removesuffix("__idx") + "__vec" for c in several]
    if several:
        indexed = OneHotEncoder(inputCols=several, outputCols=blocks, dropLast=True).fit(indexed).transform(indexed)
    assembler = VectorAssembler(inputCols=[*numeric, *blocks], outputCol=out)
    return assembler.transform(indexed).drop(*[c + "__idx" for c in cols], *blocks)


def unseen_level_report(learn: DataFrame, apply: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: applied rows, applied rows whose value was never learned, and learned levels.

    Applied values are counted per level first (map-side partial counts, so a
    level holding a large share of the rows costs nothing extra); the join then
    pairs two tables of one row per level.
    """
    learned = (
        stack_columns(learn, cols).filter(F.col("level").isNotNull())
        .select("column_name", "level").distinct().withColumn("_seen", F.lit(True))
    )
    block = learned.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("block_size"))
    applied = stack_columns(apply, cols).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    tagged = applied.join(learned, ["column_name", "level"], "left")
    report = tagged.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_applied"),
        F.sum(F.when(F.col("_seen").isNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("n_unseen"),
    )
    names = learn.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(report, "column_name", "left").join(block, "column_name", "left")
        .select("column_name", F.coalesce("n_applied", F.lit(0)).cast("bigint").alias("n_applied"),
                F.coalesce("n_unseen", F.lit(0)).cast("bigint").alias("n_unseen"),
                F.coalesce("block_size", F.lit(0)).cast("int").alias("block_size"))
    )
