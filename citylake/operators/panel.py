"""Regression on a panel of units and dates, apart from what is particular to either."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A matrix of units by units is held by the driver and by every task.
MOST_UNITS = 2000
# Share of a regressor's squares that rounding can leave where nothing is left of it.
ROUNDING = 1e-20

EFFECTS = "outcome string, effect double, standard_error double, rows bigint, units bigint"


def _shared_dates(numbered: DataFrame, date: str, n: int) -> np.ndarray:
    """For every two of ``n`` units the sum, over the dates that both have, of one by the units of that date."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = np.zeros((n, n))
        for batch in batches:
            here = np.zeros((len(batch), n))
            for row, present in enumerate(batch["present"]):
                here[row, present] = len(present) ** -0.5
            shared += here.T @ here
        i, j = np.nonzero(shared)
        yield pd.DataFrame({"i": i, "j": j, "w": shared[i, j]})

    dates = numbered.groupBy(date).agg(F.collect_list("number").alias("present")).select("present")
    cells = dates.mapInPandas(weigh, "i int, j int, w double").groupBy("i", "j").agg(F.sum("w").alias("w")).toPandas()
    shared = np.zeros((n, n))
    shared[cells["i"], cells["j"]] = cells["w"]
    return shared


def effects_within(panel: DataFrame, unit: str, date: str, regressor: str, outcomes: list[str]) -> DataFrame:
    """Least squares ``outcome = a(unit) + b(date) + effect * regressor``, for each of ``outcomes``.

    ``panel`` has at most one row per unit and date, without nulls, and need not have all of them. It is
    read several times, so it should be a stored table. There may be ``MOST_UNITS`` units; rows and dates
    are not limited. Returns a row per outcome: ``outcome``, ``effect``, ``standard_error``, ``rows`` and
    ``units``. The standard error allows for errors that belong together within a unit. Both are null if
    unit and date alone determine the regressor, so also for an empty panel.

    Subtracting the means of every date removes ``b``. What remains of ``a`` are as many equations as there
    are units, whose coefficients only say which units share dates. The remainders of regressor and
    outcomes then give the effect.
    """
    spark = panel.sparkSession
    units = [r[0] for r in panel.select(unit).distinct().limit(MOST_UNITS + 1).collect()]
    if len(units) > MOST_UNITS:
        raise ValueError(f"more than {MOST_UNITS} different values of {unit}")
    measures = [regressor, *outcomes]
    names = [f"m{i}" for i in range(len(measures))]
    if not units:
        return spark.createDataFrame([(o, None, None, 0, 0) for o in outcomes], EFFECTS)

    numbers = F.broadcast(spark.createDataFrame(list(zip(units, range(len(units)))), f"unit {panel.schema[unit].dataType.simpleString()}, number int"))
    values = panel.select(F.col(unit).alias("unit"), F.col(date).alias("date"), *(F.col(m).cast("double").alias(n) for m, n in zip(measures, names)))
    values = values.join(numbers, "unit").drop("unit")
    of_date = Window.partitionBy("date")
    centred = lambda rows: rows.select("number", *((F.col(n) - F.avg(n).over(of_date)).alias(n) for n in names))

    sums = centred(values).groupBy("number").agg(F.count(F.lit(1)).alias("rows"), *(F.sum(n).alias(n) for n in names)).toPandas().sort_values("number")
    equations = np.diag(sums["rows"].to_numpy(float)) - _shared_dates(values, "date", len(units))
    # Units are only comparable to those they share dates with, so there is more than one solution; any will do.
    own = np.linalg.lstsq(equations, sums[names].to_numpy(), rcond=None)[0]

    lasting = spark.createDataFrame([(i, *row) for i, row in enumerate(own.tolist())], "number int, " + ", ".join(f"a{n} double" for n in names))
    rest = values.join(F.broadcast(lasting), "number").select("number", "date", *((F.col(n) - F.col(f"a{n}")).alias(n) for n in names))
    products = centred(rest).groupBy("number").agg(*(F.sum(F.col(names[0]) * F.col(n)).alias(n) for n in names)).toPandas()
    squares = values.agg(F.sum(F.col(names[0]) * F.col(names[0]))).first()[0]

    of_regressor = products[names[0]].to_numpy()
    total = of_regressor.sum()
    found = []
    for outcome, name in zip(outcomes, names[1:]):
        effect = error = None
        if total > ROUNDING * squares:
            effect = float(products[name].sum() / total)
            error = float(np.sqrt(np.sum((products[name].to_numpy() - effect * of_regressor) ** 2)) / total)
        found.append((outcome, effect, error, int(sums["rows"].sum()), len(units)))
    return spark.createDataFrame(found, EFFECTS)
