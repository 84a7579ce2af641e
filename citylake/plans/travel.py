"""Travel reports over the Immigration table and checks of the raw travel records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions import sas_days_to_date, whole_number_text
from citylake.operators.lookups import code_keys
from citylake.operators.ranking import top_k_per_group
from citylake.plans.tables import decode_distinct_travel
from citylake.session import broadcast_each_if_bounded
from citylake.sources.raw import CodeLists

def _rows():
    return F.count(F.lit(1))


def port_monthly_arrivals(immigration: DataFrame) -> DataFrame:
    """Per arrival year, month and port: arrivals and how many have a departure date."""
    return immigration.groupBy("year", "month", "i94port").agg(
        F.first("i94port_city", ignorenulls=True).alias("i94port_city"),
        F.first("i94port_statecode", ignorenulls=True).alias("i94port_statecode"),
        _rows().alias("arrivals"),
        F.count("depdate_todate").alias("with_departure"),
    )


def top_ports_by_month(immigration: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest entry ports of each arrival month (ties by port label)."""
    counts = (
        immigration.where(
            F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("i94port").isNotNull()
        )
        .groupBy("year", "month", "i94port")
        .agg(_rows().alias("arrivals"))
    )
    ranked = top_k_per_group(
        counts, ["year", "month"], [F.col("arrivals").desc(), F.col("i94port").asc()], k
    )
    return ranked.select("year", "month", "rank", "i94port", "arrivals")


def arrivals_by_citizenship(immigration: DataFrame) -> DataFrame:
    """Monthly arrivals per country of citizenship."""
    return immigration.groupBy("year", "month", "i94cit").agg(_rows().alias("arrivals"))


def arrivals_by_visa_mode(immigration: DataFrame) -> DataFrame:
    """Arrivals per visa category and travel mode, with a subtotal per visa and a grand
    total, told apart by ``level`` ('detail', 'visa', 'total')."""
    rolled = immigration.rollup("i94visa", "i94mode").agg(
        _rows().alias("arrivals"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "visa").otherwise("total")
    )
    return rolled.select(level.alias("level"), "i94visa", "i94mode", "arrivals")


def _stays(immigration: DataFrame) -> DataFrame:
    stay = F.datediff("depdate_todate", "arrdate_todate")
    return immigration.select("i94visa", stay.alias("stay")).where(
        F.col("stay").isNotNull() & (F.col("stay") >= 0)
    )


def stay_length_by_visa(immigration: DataFrame) -> DataFrame:
    """Per visa category: travelers with a known, non-negative stay, and the mean,
    shortest and longest stay in days."""
    return _stays(immigration).groupBy("i94visa").agg(
        _rows().alias("travelers"),
        F.avg("stay").alias("avg_stay"),
        F.min("stay").alias("min_stay"),
        F.max("stay").alias("max_stay"),
    )


def approx_stay_quantiles(immigration: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per visa category: travelers with a stay and approximate 50th, 90th and 99th
    percentile stays (each an observed stay; rank error at most 1/accuracy)."""
    q = F.percentile_approx("stay", [0.5, 0.9, 0.99], accuracy)
    return (
        _stays(immigration)
        .groupBy("i94visa")
        .agg(_rows().alias("travelers"), q.alias("q"))
        .select(
            "i94visa",
            "travelers",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_travelers_by_port(immigration: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per arrival year, month and port: an estimate of distinct record ids.

    Uses mergeable HyperLogLog sketches (2^lg_config_k buckets, about 0.8% standard error
    at the default), which are exact for small groups and are combined inside each map
    task, so the shuffle carries one small sketch per group and task."""
    return immigration.groupBy("year", "month", "i94port").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cicid", lg_config_k)).alias("travelers")
    )


def open_departures_by_port(immigration: DataFrame) -> DataFrame:
    """Per port: arrivals, those without a departure date, and their share."""
    return (
        immigration.groupBy("i94port")
        .agg(_rows().alias("arrivals"), F.count_if(F.col("depdate_todate").isNull()).alias("open"))
        .withColumn("open_share", F.col("open") / F.col("arrivals"))
    )


def airline_arrival_share(immigration: DataFrame, airline: DataFrame) -> DataFrame:
    """Per airline code on arrivals: arrivals, share of all arrivals with a code, and
    whether the Airline table knows the code."""
    counts = (
        immigration.where(F.col("airline").isNotNull())
        .groupBy("airline")
        .agg(_rows().alias("arrivals"))
    )
    # One row per distinct code; the code space of two-character carrier codes bounds
    # this window's single partition.
    total = F.sum("arrivals").over(Window.partitionBy())
    codes = airline.where(F.col("iata").isNotNull()).select(F.col("iata").alias("__iata")).distinct()
    return (
        counts.withColumn("share", F.col("arrivals") / total)
        .join(codes, F.col("airline") == F.col("__iata"), "left")
        .select("airline", "arrivals", "share", F.col("__iata").isNotNull().alias("known"))
    )


def traveler_age_gender(immigration: DataFrame) -> DataFrame:
    """Arrivals per gender and ten-year age band (floor(age / 10) * 10)."""
    band = (F.floor(F.col("i94bir") / 10) * 10).cast("int")
    return immigration.groupBy("gender", band.alias("age_band")).agg(_rows().alias("arrivals"))


def weekday_arrivals(immigration: DataFrame, calendar: DataFrame) -> DataFrame:
    """Arrivals per entry port and weekday (Sunday = 1) of the arrival date, read from
    the Time calendar; records without an arrival date are left out."""
    days = calendar.select("date_ref", "weekday")
    return (
        immigration.join(days, F.col("arrdate_todate") == F.col("date_ref"))
        .groupBy("i94port", "weekday")
        .agg(_rows().alias("arrivals"))
    )


def arrivals_by_destination_state(immigration: DataFrame) -> DataFrame:
    """Per destination state: arrivals and distinct entry ports used."""
    return immigration.groupBy("i94addr").agg(
        _rows().alias("arrivals"), F.countDistinct("i94port").alias("ports")
    )


# --- raw travel records -------------------------------------------------------------

_ROLES = [
    # role, raw column, code list attribute, numeric match
    ("citizenship", "i94cit", "countries", True),
    ("residence", "i94res", "countries", True),
    ("port", "i94port", "ports", False),
    ("state", "i94addr", "states", False),
    ("mode", "i94mode", "modes", True),
    ("visa", "i94visa", "visas", True),
]


def unmapped_travel_codes(travel: DataFrame, codes: CodeLists) -> DataFrame:
    """Per role and raw code that no code list decodes: the records carrying it.

    Codes are counted first (one row per distinct code and role), so the anti joins
    against the code lists only see distinct codes."""
    keys = broadcast_each_if_bounded(
        [code_keys(getattr(codes, attr), "value", numeric) for _, _, attr, numeric in _ROLES]
    )
    parts = []
    for (role, col, _, numeric), known in zip(_ROLES, keys):
        counts = travel.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw")).agg(_rows().alias("records"))
        missing = counts.join(known, F.col("raw") == F.col("__key"), "left_anti")
        text = whole_number_text("raw") if numeric else F.col("raw")
        parts.append(missing.select(F.lit(role).alias("role"), text.alias("code"), "records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _copies_per_file(travel: DataFrame) -> DataFrame:
    """``cicid, src_file, n``: rows that equal each other in both are copies, so these two
    columns are all that counting repeats needs to shuffle."""
    return travel.groupBy("cicid", "src_file").agg(_rows().alias("n"))


def duplicate_travel_records(travel: DataFrame) -> DataFrame:
    """Record ids found in more than one raw row: copies, distinct files, and whether
    all copies agree in every column except the batch file and batch month.

    Ids are counted first. Only rows of repeated ids are then compared, by the smallest and
    largest row image per id (an exact, order-based comparison)."""
    whole = F.col("cicid").try_cast("bigint")
    repeated = (
        _copies_per_file(travel)
        .groupBy(whole.alias("id"))
        .agg(F.sum("n").alias("copies"), F.count_distinct("src_file").cast("int").alias("files"))
        .where("copies > 1")
    )
    others = [c for c in travel.columns if c not in ("src_file", "i94mon", "cicid")]
    image = F.struct(*[F.col(c) for c in others])
    images = (
        travel.withColumn("id", whole)
        .join(repeated.select("id"), "id", "left_semi")
        .groupBy("id")
        .agg(F.min(image).alias("lo"), F.max(image).alias("hi"))
    )
    return repeated.join(images, "id").select(
        F.col("id").alias("cicid"), "copies", "files", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )


def _arrival_month_differs(travel: DataFrame) -> DataFrame:
    arr = sas_days_to_date("arrdate")
    return travel.withColumns({"arr_year": F.year(arr), "arr_month": F.month(arr)}).withColumn(
        "late",
        F.col("arr_year").isNotNull()
        & (
            (F.col("arr_year") != F.col("i94yr"))
            | (F.col("arr_month") != F.col("i94mon"))
        ),
    )


def late_travel_records(travel: DataFrame) -> DataFrame:
    """Per batch file and arrival month: raw rows whose arrival month is not the batch's."""
    return (
        _arrival_month_differs(travel)
        .where(F.col("late"))
        .groupBy("src_file", "arr_year", "arr_month")
        .agg(_rows().alias("records"))
    )


def travel_record_issues(travel: DataFrame, codes: CodeLists) -> DataFrame:
    """Counts of ten kinds of defect in the raw travel records (a row counts under each
    issue it has; all ten issues are always reported)."""
    ports, states, countries = broadcast_each_if_bounded(
        [
            codes.ports.select(F.col("value").alias("__port")).distinct(),
            codes.states.select(F.col("value").alias("__state")).distinct(),
            codes.countries.select(F.col("value").try_cast("double").alias("__country"))
            .where(F.col("__country").isNotNull())
            .distinct(),
        ]
    )
    rows = (
        _arrival_month_differs(travel)
        .join(ports, F.col("i94port") == F.col("__port"), "left")
        .join(states, F.col("i94addr") == F.col("__state"), "left")
        .join(countries.withColumnRenamed("__country", "__cit"), F.col("i94cit") == F.col("__cit"), "left")
        .join(countries.withColumnRenamed("__country", "__res"), F.col("i94res") == F.col("__res"), "left")
    )
    arr, dep = F.col("arrdate"), F.col("depdate")
    arr_ok = arr.isNotNull() & ~F.isnan(arr) & (arr != 0)
    dep_ok = dep.isNotNull() & ~F.isnan(dep) & (dep != 0)
    flags = rows.agg(
        F.count_if(~arr_ok).alias("null_arrival"),
        F.count_if(dep == 0).alias("zero_departure"),
        F.count_if(arr_ok & dep_ok & (dep < arr)).alias("departure_before_arrival"),
        F.count_if(F.col("i94port").isNotNull() & F.col("__port").isNull()).alias("unmapped_port"),
        F.count_if(F.col("i94addr").isNotNull() & F.col("__state").isNull()).alias("unmapped_state"),
        F.count_if(F.col("i94cit").isNotNull() & F.col("__cit").isNull()).alias("unmapped_citizenship"),
        F.count_if(F.col("i94res").isNotNull() & F.col("__res").isNull()).alias("unmapped_residence"),
        F.count_if(F.col("late")).alias("late_record"),
    )
    issues = [
        "null_arrival",
        "zero_departure",
        "departure_before_arrival",
        "unmapped_port",
        "unmapped_state",
        "unmapped_citizenship",
        "unmapped_residence",
        "repeated_in_file",
        "repeated_across_files",
        "late_record",
    ]
    # Extra copies within a file, and rows whose id occurs in more than one file.
    repeats = (
        _copies_per_file(travel)
        .groupBy("cicid")
        .agg(_rows().alias("files"), F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("extra"))
        .agg(
            F.sum("extra").alias("repeated_in_file"),
            F.sum(F.when(F.col("files") > 1, F.col("n"))).alias("repeated_across_files"),
        )
    )
    both = flags.unionByName(repeats, allowMissingColumns=True)
    summed = both.agg(*[F.sum(c).cast("bigint").alias(c) for c in issues])
    stack = ", ".join(f"'{c}', `{c}`" for c in issues)
    return summed.selectExpr(f"stack({len(issues)}, {stack}) AS (issue, records)").select(
        "issue", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")
    )


def reconcile_travel_counts(travel: DataFrame, codes: CodeLists) -> DataFrame:
    """Per batch file: rows received, distinct rows received, rows the Immigration build
    produces from the file, and the difference (processed - received)."""
    received = (
        _copies_per_file(travel)
        .groupBy("src_file")
        .agg(F.sum("n").alias("received"), _rows().alias("distinct_received"))
    )
    processed = (
        decode_distinct_travel(travel, codes)
        .groupBy(F.col("src_file").alias("__f2"))
        .agg(_rows().alias("processed"))
    )
    return (
        received.join(processed, F.col("src_file").eqNullSafe(F.col("__f2")), "left")
        .select(
            "src_file",
            "received",
            "distinct_received",
            F.coalesce("processed", F.lit(0)).alias("processed"),
            (F.coalesce("processed", F.lit(0)) - F.col("received")).alias("difference"),
        )
    )
