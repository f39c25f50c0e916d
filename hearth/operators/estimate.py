"""Estimating prices from categories and the date of sale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.encoding import indexer, learn_levels

#: Seconds of a mean calendar year, and those from 1970 to 2000.
YEAR, YEAR_2000 = 31_556_952, 946_684_800


def price_model(train: DataFrame, price: str, date: str, cols: Sequence[str]) -> PipelineModel:
    """A fitted pipeline that adds ``estimated_price``, above 0, to rows with ``date`` and ``cols``.

    The log price is a sum of one effect per category and a curve over time. Large errors
    count by their size, not its square, so that token transfers don't pull the estimates. A
    category value that the training rows lack has no effect.
    """
    years = f"(unix_timestamp({date}) - {YEAR_2000}) / {YEAR}D"
    # values get a leading sign, since the encoder takes no empty text
    names = ", ".join(f"concat('=', {c}) AS {c}__name" for c in cols)
    inputs = SQLTransformer(statement=f"SELECT *, {years} AS _years, pow({years}, 2) AS _years_2, pow({years}, 3) AS _years_3, {names} FROM __THIS__")
    rows, named = inputs.transform(train.withColumn("_log_price", F.log(price))), [c + "__name" for c in cols]
    index = indexer(learn_levels(rows, named), named, "__idx", handle_invalid="keep")
    rows, blocks = index.transform(rows), [c + "__vec" for c in cols]
    onehot = OneHotEncoder(inputCols=[c + "__idx" for c in named], outputCols=blocks, dropLast=True).fit(rows)
    assemble = VectorAssembler(inputCols=["_years", "_years_2", "_years_3", *blocks], outputCol="_features")
    model = LinearRegression(featuresCol="_features", labelCol="_log_price", predictionCol="_log_estimate", loss="huber", regParam=1e-4, maxIter=100)
    to_price = SQLTransformer(statement="SELECT *, exp(_log_estimate) AS estimated_price FROM __THIS__")
    return PipelineModel([inputs, *index.stages, onehot, assemble, model.fit(assemble.transform(onehot.transform(rows))), to_price])
