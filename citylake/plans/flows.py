"""Traveler flows and the population / air-quality panel.

The flagship question: per city and day, how does the population, adjusted by the day's
arrivals and departures, move beside the city's air quality?

* :func:`daily_port_flows` counts arrivals (by arrival date) and departures (by departure
  date) per entry port and aligns them on the same day.
* :func:`city_day_panel` keeps the days with arrivals, attaches the city's population and
  the day's mean air-quality indices, and computes the net flow.
* :func:`population_air_trend` adds the running net flow, the adjusted population and the
  day-to-day change of the NO2 index.

Arrivals and departures are counted in one aggregation over a two-sided projection of
each record instead of two aggregations and a full outer join: the table is scanned
once, partial counts are combined inside each map task (so a port holding a large share
of the records adds no skew), and only one row per (day, port) is shuffled.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.operators.asof import latest_before
from citylake.operators.trends import change_from_previous, running_total
from citylake.plans.air import AQI_COLUMNS, city_daily_air_quality
from citylake.plans.demographics import city_population
from citylake.plans.tables import port_dimension

PORT_COLUMNS = ["i94port", "i94port_city", "i94port_statecode"]

PANEL_COLUMNS = [
    "city",
    "state",
    "total_population",
    "i94port",
    "date_arr",
    "date_dep",
    "cntarr",
    "cntdep",
    "no2_aqi",
    "o3_aqi",
    "so2_aqi",
    "co_aqi",
    "summ_io",
]

TREND_COLUMNS = PANEL_COLUMNS + [
    "cum_io",
    "current_population",
    "prev_no2_aqi",
    "diff_no2_aqi",
    "roc_no2_aqi",
]


def flow_side_counts(immigration: DataFrame, by: list[str]) -> DataFrame:
    """Arrival and departure counts per (``by``, day, port, ``unpaired``).

    Each record contributes an arrival at its arrival date and a departure at its
    departure date. Groups with a NULL day or port never pair with the other side, so
    they are kept apart by the side tag ``unpaired`` ('arr' or 'dep'; NULL for groups
    that pair). Counts of several inputs can be added up by the same key.
    """
    side = F.col("side")
    sides = immigration.select(
        *by,
        *PORT_COLUMNS,
        F.inline(
            F.array(
                F.struct(
                    F.col("arrdate_todate").alias("flow_date"),
                    F.lit("arr").alias("side"),
                    F.lit(1).alias("a"),
                    F.lit(0).alias("d"),
                ),
                F.struct(
                    F.col("depdate_todate").alias("flow_date"),
                    F.lit("dep").alias("side"),
                    F.lit(0).alias("a"),
                    F.lit(1).alias("d"),
                ),
            )
        ),
    )
    unpaired = F.when(F.col("flow_date").isNull() | F.col("i94port").isNull(), side)
    return sides.groupBy(*by, "flow_date", *PORT_COLUMNS, unpaired.alias("unpaired")).agg(
        F.sum("a").alias("cntarr"), F.sum("d").alias("cntdep")
    )


def _flow_counts(immigration: DataFrame, by: list[str]) -> DataFrame:
    return flow_side_counts(immigration, by).drop("unpaired")


def daily_port_flows(immigration: DataFrame) -> DataFrame:
    """One row per day and entry port with arrivals (``cntarr``) and departures
    (``cntdep``), 0 for a missing side. Days or ports that are NULL never pair, so they
    appear once per side."""
    return _flow_counts(immigration, []).select(
        "flow_date",
        *PORT_COLUMNS,
        F.col("cntarr").cast("bigint"),
        F.col("cntdep").cast("bigint"),
    )


def _panel(
    immigration: DataFrame, demographic: DataFrame, pollution: DataFrame, by: list[str]
) -> DataFrame:
    arrivals = _flow_counts(immigration, by).where(
        (F.col("cntarr") > 0) & F.col("flow_date").isNotNull() & F.col("i94port").isNotNull()
    )
    population = city_population(demographic)
    air = city_daily_air_quality(pollution).where(F.col("date_local").isNotNull())
    panel = arrivals.join(population, arrivals["i94port_city"] == population["city"]).join(
        air.withColumnRenamed("city", "air_city"),
        (F.col("air_city") == F.col("i94port_city")) & (F.col("date_local") == F.col("flow_date")),
    )
    cntarr = F.col("cntarr").cast("int")
    cntdep = F.col("cntdep").cast("int")
    return panel.select(
        *by,
        "city",
        "state",
        "total_population",
        "i94port",
        F.col("flow_date").alias("date_arr"),
        F.when(cntdep > 0, F.col("flow_date")).alias("date_dep"),
        cntarr.alias("cntarr"),
        cntdep.alias("cntdep"),
        "no2_aqi",
        "o3_aqi",
        "so2_aqi",
        "co_aqi",
        (cntarr - cntdep).alias("summ_io"),
    )


def city_day_panel(immigration: DataFrame, demographic: DataFrame, pollution: DataFrame) -> DataFrame:
    """Per city (and state, population), port and arrival day: arrivals, departures
    paired on the same day and port, the day's mean air-quality indices and the net flow
    ``summ_io``.

    Only days with arrivals, a matching demographic city and air-quality readings stay;
    cities with namesakes in two states give one row per state."""
    return _panel(immigration, demographic, pollution, [])


def _trend(panel: DataFrame, by: list[str]) -> DataFrame:
    keys = by + ["city"]
    with_total = running_total(panel, keys, "date_arr", "summ_io", "cum_io").withColumn(
        "cum_io", F.col("cum_io").cast("bigint")
    )
    with_pop = with_total.withColumn(
        "current_population", F.col("total_population").cast("bigint") + F.col("cum_io")
    )
    return change_from_previous(
        with_pop,
        keys,
        [F.col("date_arr"), F.col("state"), F.col("total_population"), F.col("i94port")],
        "no2_aqi",
        "prev_no2_aqi",
        "diff_no2_aqi",
        "roc_no2_aqi",
    ).select(*by, *TREND_COLUMNS)


def population_air_trend(
    immigration_month: DataFrame, demographic: DataFrame, pollution_month: DataFrame
) -> DataFrame:
    """The flagship trend for one month.

    Inputs are the Immigration rows of one arrival month and the Pollution rows of the
    same reading month. Adds ``cum_io`` (the city's net flow summed over its days up to
    this one), ``current_population`` (population plus ``cum_io``), and the previous
    row's NO2 index with the difference and rate of change (0 when undefined)."""
    return _trend(_panel(immigration_month, demographic, pollution_month, []), [])


def population_air_trend_by_month(
    immigration: DataFrame, demographic: DataFrame, pollution: DataFrame
) -> DataFrame:
    """:func:`population_air_trend` for every arrival month present, each month on its
    own (counts, pairing and running totals restart each month), computed in one plan
    keyed by ``year`` and ``month``."""
    return _trend(_panel(immigration, demographic, pollution, ["year", "month"]), ["year", "month"])


def flow_air_correlation(panel: DataFrame) -> DataFrame:
    """Per city and state: the number of days and the Pearson correlation between the
    day's net traveler flow and its NO2 index (NULL with fewer than two days or a
    constant series)."""
    daily = panel.groupBy("city", "state", "date_arr").agg(
        F.sum("summ_io").cast("double").alias("net_flow"), F.avg("no2_aqi").alias("no2")
    )
    # Pearson correlation as covariance over the product of standard deviations; the
    # division is guarded so a constant series gives NULL instead of an error.
    n = F.count(F.lit(1))
    return daily.groupBy("city", "state").agg(
        n.alias("days"),
        F.when(
            (n >= 2) & (F.var_pop("net_flow") > 0) & (F.var_pop("no2") > 0),
            F.try_divide(
                F.covar_pop("net_flow", "no2"),
                F.stddev_pop("net_flow") * F.stddev_pop("no2"),
            ),
        ).alias("correlation"),
    )


def _poisson_weight(*key) -> Column:
    """A Poisson number of mean 1, always the same for the same ``key``."""
    uniform = F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") * 2.0**-53
    # Chance of at most 0, 1, ... 14; larger numbers come once in 10^12 draws.
    below = accumulate(math.exp(-1) / math.factorial(n) for n in range(15))
    return sum(((uniform >= F.lit(p)).cast("int") for p in below), F.lit(0))


def flow_air_correlation_range(panel: DataFrame, replicates: int = 400, coverage: float = 0.95) -> DataFrame:
    """Per city and state: the correlation of :func:`flow_air_correlation` and the range ``low`` to
    ``high`` that holds the true one with the given ``coverage``.

    The range comes from a Poisson bootstrap: in each replicate, every week counts a random number of
    times. Days of a week stay together because they are alike. Only weekly sums are replicated, so
    the work doesn't grow with the travelers. A constant series gives nulls, as does a single
    week for the range; ranges from fewer than about ten weeks are rough."""
    x, y = F.col("x"), F.col("y")
    days = panel.groupBy("city", "state", "date_arr").agg(F.sum("summ_io").cast("double").alias("x"), F.avg("no2_aqi").alias("y"))
    days = days.where("x is not null and y is not null")
    sums = {"n": F.lit(1.0), "sx": x, "sy": y, "sxx": x * x, "syy": y * y, "sxy": x * y}
    weeks = days.groupBy("city", "state", F.trunc("date_arr", "week").alias("week")).agg(*[F.sum(e).alias(c) for c, e in sums.items()])
    # Replicate 0 is the data as it is.
    drawn = weeks.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
    weight = F.when(F.col("replicate") == 0, 1).otherwise(_poisson_weight("city", "state", "week", "replicate"))
    drawn = drawn.withColumn("w", weight).where("w > 0").groupBy("city", "state", "replicate").agg(
        *[F.sum(F.col("w") * F.col(c)).alias(c) for c in sums], F.count(F.lit(1)).alias("weeks")
    )
    vx, vy, vxy = (F.col("n") * F.col(s) - F.col(a) * F.col(b) for s, a, b in (("sxx", "sx", "sx"), ("syy", "sy", "sy"), ("sxy", "sx", "sy")))
    # What rounding leaves of a constant series doesn't count as variance.
    varies = (vx > F.col("n") * F.col("sxx") * 1e-12) & (vy > F.col("n") * F.col("syy") * 1e-12)
    r = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), vxy / F.sqrt(vx) / F.sqrt(vy))))
    whole, tail = F.col("replicate") == 0, (1 - coverage) / 2
    found = drawn.withColumn("r", r).groupBy("city", "state").agg(
        F.max(F.when(whole, F.col("n"))).cast("bigint").alias("days"),
        F.max(F.when(whole, F.col("weeks"))).alias("weeks"),
        F.max(F.when(whole, F.col("r"))).alias("correlation"),
        F.percentile(F.when(~whole, F.col("r")), F.array(F.lit(tail), F.lit(1 - tail))).alias("range"),
    )
    bound = lambda i: F.when((F.col("weeks") > 1) & F.col("correlation").isNotNull(), F.col("range")[i])
    return found.select("city", "state", "days", "weeks", "correlation", bound(0).alias("low"), bound(1).alias("high"))


def port_city_match_report(
    ports: DataFrame, demographic: DataFrame, pollution: DataFrame
) -> DataFrame:
    """Per port city (as written in the port labels): how many port codes name it,
    whether the Demographic and Pollution tables know the city, and in how many
    demographic states it exists."""
    port_cities = (
        port_dimension(ports)
        .where(F.col("i94port_city").isNotNull())
        .groupBy(F.col("i94port_city").alias("port_city"))
        .agg(F.countDistinct("value").alias("ports"))
    )
    demo = (
        demographic.where(F.col("city").isNotNull())
        .groupBy(F.col("city").alias("demo_city"))
        .agg(F.countDistinct("state").alias("states"))
    )
    air = pollution.where(F.col("city").isNotNull()).select(F.col("city").alias("air_city")).distinct()
    out = port_cities.join(demo, F.col("port_city") == F.col("demo_city"), "left").join(
        air, F.col("port_city") == F.col("air_city"), "left"
    )
    return out.select(
        "port_city",
        "ports",
        F.col("demo_city").isNotNull().alias("in_demographic"),
        F.col("air_city").isNotNull().alias("in_pollution"),
        F.coalesce(F.col("states"), F.lit(0)).cast("bigint").alias("states"),
    )


def city_day_latest_air(immigration: DataFrame, pollution: DataFrame, max_days: int = 7) -> DataFrame:
    """Each city's daily arrivals and departures beside the latest air quality known by that day, if it
    is at most ``max_days`` days old. Days without readings stay, with null indices."""
    flows = daily_port_flows(immigration).where("flow_date is not null and i94port_city is not null")
    flows = flows.groupBy("i94port_city", "flow_date").agg(F.sum("cntarr").alias("cntarr"), F.sum("cntdep").alias("cntdep"))
    air = city_daily_air_quality(pollution).select(F.col("city").alias("i94port_city"), F.col("date_local").alias("air_date"), *AQI_COLUMNS)
    return latest_before(flows, air, ["i94port_city"], "flow_date", "air_date", max_days).select(
        "i94port_city", "flow_date", "cntarr", "cntdep", "air_date", F.datediff("flow_date", "air_date").alias("age_days"), *AQI_COLUMNS
    )
