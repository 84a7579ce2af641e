"""Entry ports beside the cities of the demographic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.text import trim_spaces
from citylake.plans.tables import port_dimension

# One typing error is allowed for so many characters of a name.
CHARACTERS_PER_ERROR = 5


def _name(text) -> F.Column:
    return F.upper(trim_spaces(text))


def match_port_cities(ports: DataFrame, demographic: DataFrame) -> DataFrame:
    """Each port with the demographic cities whose names are closest to its own.

    A name may differ by one insertion, deletion or replacement for every five characters. So if the
    port's name is cut into one piece more than that, a match holds one of them unchanged. Only cities
    with such a piece are compared, of the port's state if its label names one. Ports without a
    match stay, with null columns.
    """
    label = F.col("i94port")
    named = port_dimension(ports).select("value", "i94port").distinct().select(
        "value", "i94port", _name(F.substring_index(label, ",", 1)).alias("name"),
        F.when(F.contains(label, F.lit(",")), trim_spaces(F.substring_index(label, ",", -1))).alias("port_state"),
    )
    size, errors = F.length("name"), F.floor(F.length("name") / CHARACTERS_PER_ERROR).cast("int")
    start = lambda i: F.floor(i * size / (errors + 1)).cast("int")
    piece = lambda i: F.substr(F.col("name"), start(i) + 1, start(i + 1) - start(i))
    pieces = named.where(size > 0).withColumn("errors", errors).withColumn("piece", F.explode(F.array_distinct(F.transform(F.sequence(F.lit(0), errors), piece))))

    cities = demographic.where(F.trim("city") != "").select("city", "state_code").distinct().withColumn("city_name", _name("city"))
    # No piece is longer than this.
    places = F.sequence(F.lit(1), F.greatest(F.length("city_name"), F.lit(1)))
    parts = F.flatten(F.transform(places, lambda i: F.transform(F.sequence(F.lit(1), F.lit(CHARACTERS_PER_ERROR)), lambda n: F.substr(F.col("city_name"), i, n))))
    indexed = cities.withColumn("piece", F.explode(F.array_distinct(parts)))

    close = pieces.join(indexed, "piece").where("port_state is null or port_state = state_code")
    close = close.select("value", "i94port", "city", "state_code", "errors", F.levenshtein("name", "city_name").alias("distance")).distinct()
    best = Window.partitionBy("value", "i94port").orderBy("distance")
    close = close.where("distance <= errors").withColumn("place", F.rank().over(best)).where("place = 1")
    found = close.select(F.col("value").alias("port"), F.col("i94port").alias("label"), "city", "state_code", F.col("distance").cast("int").alias("distance"))
    same = (F.col("value") == F.col("port")) & F.col("i94port").eqNullSafe(F.col("label"))
    return named.join(found, same, "left").select(
        "value", "i94port", "city", "state_code", "distance"
    )
