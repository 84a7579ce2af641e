"""Entry points: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as ``<name>.parquet``. Queries over the curated
tables read a lake built from that folder (see :func:`citylake.plans.lake.open_lake`):
it is built once per set of input files, under the session's shared folder
(``spark.checkpoint.dir``), and reused by later queries. Each function returns a
DataFrame without collecting it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.operators.dependencies import column_dependencies
from citylake.plans import air, climate, demographics, drift, flows, forecast, ports, quality, tables, travel, visitors
from citylake.plans.lake import (
    build_lake as _build_lake,
    build_lake_from_files as _build_lake_from_files,
    open_lake,
    read_lake_table,
    required_key_violations,
    source_fingerprint,
    stored_row_counts,
    write_lake_table,
)
from citylake.session import shared_dir
from citylake.sources.deliveries import delivered_table
from citylake.sources.lake import read_table, write_table
from citylake.sources.raw import (
    AIR_QUALITY,
    AIRLINES,
    DEMOGRAPHICS,
    SOURCE_FILES,
    TEMPERATURE,
    TRAVEL,
    CodeLists,
    RawSources,
    read_raw,
)

log = logging.getLogger(__name__)

# The flagship's month.
FLAGSHIP_YEAR = 2016
FLAGSHIP_MONTH = 1

# What an air-quality reading says about its site and units.
SITE_COLUMNS = [
    "state_code", "county_code", "site_num", "address", "state", "county", "city", "no2_units", "o3_units", "so2_units", "co_units",
]


def _work_root(spark: SparkSession, source_dir: str, kind: str) -> str:
    """A new folder for each call, so that results of earlier calls stay readable."""
    return f"{shared_dir(spark)}/citylake/{kind}/{source_fingerprint(spark, source_dir)}/{uuid.uuid4().hex[:12]}"


# --- lake builds ----------------------------------------------------------------------


def build_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write all six curated tables; returns each table's row count."""
    counts = _build_lake(spark, RawSources.read(spark, source_dir), _work_root(spark, source_dir, "builds"))
    return counts


def scan_sas_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """All travel records of the delivered SAS7BDAT batch files."""
    return delivered_table(read_raw(spark, source_dir, SOURCE_FILES), TRAVEL)


def build_lake_from_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all six curated tables from the delivered original files; returns the records read
    and the rows written for each table."""
    root = f"{shared_dir(spark)}/citylake/deliveries/{uuid.uuid4().hex[:12]}"
    return _build_lake_from_files(read_raw(spark, source_dir, SOURCE_FILES), f"{root}/raw", f"{root}/lake")


def _build_one(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    root = _work_root(spark, source_dir, "tables")
    rows = write_lake_table(df, root, name)
    log.info("%s: %d rows written", name, rows)
    return read_lake_table(spark, root, name)


def build_immigration_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode and de-duplicate all travel batches into Immigration, write it by arrival year/month, return it."""
    raw = RawSources.read(spark, source_dir)
    return _build_one(spark, source_dir, "Immigration", tables.build_immigration(raw.travel, raw.codes))


def build_worldtemp_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean city temperatures into WorldTemp, write it by reading year/month, return it."""
    df = tables.build_worldtemp(read_raw(spark, source_dir, TEMPERATURE))
    return _build_one(spark, source_dir, "WorldTemp", df)


def build_demographic_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean city demographics into Demographic (one row per city, state and race), write and return it."""
    df = tables.build_demographic(read_raw(spark, source_dir, DEMOGRAPHICS))
    return _build_one(spark, source_dir, "Demographic", df)


def build_pollution_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean site readings into Pollution (complete rows only), write it by reading year/month, return it."""
    df = tables.build_pollution(read_raw(spark, source_dir, AIR_QUALITY))
    return _build_one(spark, source_dir, "Pollution", df)


def build_airline_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the airline registry into Airline (airlines with a code), write and return it."""
    df = tables.build_airline(read_raw(spark, source_dir, AIRLINES))
    return _build_one(spark, source_dir, "Airline", df)


def build_time_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of the dates in the written Immigration, WorldTemp and Pollution tables."""
    lake = open_lake(spark, source_dir)
    df = tables.build_time(lake.immigration, lake.worldtemp, lake.pollution)
    return _build_one(spark, source_dir, "Time", df)


def check_lake_required_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per non-null rule of the written lake, the number of rows breaking it."""
    return required_key_violations(open_lake(spark, source_dir))


def check_lake_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the six written lake tables, read back from their roots."""
    return stored_row_counts(open_lake(spark, source_dir))


# --- raw-record conversions -------------------------------------------------------------


def convert_travel_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw travel day offsets turned into arrival and departure dates, one row per raw row."""
    return tables.convert_travel_dates(read_raw(spark, source_dir, TRAVEL))


def port_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each port code's label trimmed and split into city and state."""
    return tables.port_dimension(CodeLists.read(spark, source_dir).ports)


# --- flows and the flagship -------------------------------------------------------------


def daily_port_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals and departures per day and entry port, aligned on the same day."""
    return flows.daily_port_flows(open_lake(spark, source_dir).immigration)


def city_day_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flows, population and daily mean air quality per city, port and arrival day (all months)."""
    lake = open_lake(spark, source_dir)
    return flows.city_day_panel(lake.immigration, lake.demographic, lake.pollution)


def population_air_trend(
    spark: SparkSession,
    source_dir: str,
    year: int = FLAGSHIP_YEAR,
    month: int = FLAGSHIP_MONTH,
    city: str | None = None,
) -> DataFrame:
    """The flagship for one month, reading only that month's partitions; for one city (as the
    Demographic table writes it) if ``city`` is given. A month without data gives no rows."""
    lake = open_lake(spark, source_dir)
    trend = flows.population_air_trend(
        lake.month("Immigration", year, month), lake.demographic, lake.month("Pollution", year, month)
    )
    return trend if city is None else trend.where(trend["city"] == city)


def population_air_trend_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship for every month of 2016, each month on its own."""
    lake = open_lake(spark, source_dir)
    imm = lake.immigration.where(f"year = {FLAGSHIP_YEAR}")
    pol = lake.pollution.where(f"year = {FLAGSHIP_YEAR}")
    return flows.population_air_trend_by_month(imm, lake.demographic, pol)


def flow_air_correlation_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of traveler flow and NO2 index per city, with its 95 percent range."""
    return flows.flow_air_correlation_range(city_day_panel(spark, source_dir))


def flow_air_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and state, Pearson correlation of daily net flow with the daily NO2 index."""
    return flows.flow_air_correlation(city_day_panel(spark, source_dir))


def port_city_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which port cities find a demographic city and air-quality readings."""
    lake = open_lake(spark, source_dir)
    return flows.port_city_match_report(
        CodeLists.read(spark, source_dir).ports, lake.demographic, lake.pollution
    )


# --- air quality ----------------------------------------------------------------------


def city_daily_air_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean air-quality indices per city and day."""
    return air.city_daily_air_quality(open_lake(spark, source_dir).pollution)


def pollution_monthly_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean air-quality indices, readings and sites per city and month."""
    return air.pollution_monthly_city(open_lake(spark, source_dir).pollution)


def pollution_state_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly NO2 and ozone means and peaks per state."""
    return air.pollution_state_yearly(open_lake(spark, source_dir).pollution)


def city_air_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten cities with the highest mean NO2 index in each year."""
    return air.city_air_rank(open_lake(spark, source_dir).pollution)


def no2_rolling_7day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day trailing mean of each city's daily NO2 index."""
    return air.no2_rolling_7day(open_lake(spark, source_dir).pollution)


def approx_city_no2_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each city's daily NO2 index."""
    return air.approx_city_no2_quantiles(open_lake(spark, source_dir).pollution)


def pollution_units_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units used for each gas in the raw readings, with counts."""
    return air.pollution_units_inventory(read_raw(spark, source_dir, AIR_QUALITY))


# --- demographics -----------------------------------------------------------------------


def city_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per city, state and total population."""
    return demographics.city_population(open_lake(spark, source_dir).demographic)


def namesake_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """City names found in more than one state."""
    return demographics.namesake_cities(open_lake(spark, source_dir).demographic)


def state_demographic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population, foreign-born and veteran totals per state."""
    return demographics.state_demographic_summary(open_lake(spark, source_dir).demographic)


def demographic_race_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each race group's share of its city's population."""
    return demographics.demographic_race_shares(open_lake(spark, source_dir).demographic)


# --- climate ----------------------------------------------------------------------------


def city_monthly_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-run mean temperature per city and calendar month."""
    return climate.city_monthly_temperature(open_lake(spark, source_dir).worldtemp)


def country_yearly_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean temperature and uncertainty per country."""
    return climate.country_yearly_temperature(open_lake(spark, source_dir).worldtemp)


def temperature_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each monthly city temperature minus the city's long-run mean for that month."""
    return climate.temperature_anomaly(open_lake(spark, source_dir).worldtemp)


def temperature_gap_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months missing inside each city's temperature record."""
    return climate.temperature_gap_months(open_lake(spark, source_dir).worldtemp)


# --- travel -----------------------------------------------------------------------------


def port_monthly_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per port and arrival month, with how many have a departure."""
    return travel.port_monthly_arrivals(open_lake(spark, source_dir).immigration)


def top_ports_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest entry ports of each arrival month."""
    return travel.top_ports_by_month(open_lake(spark, source_dir).immigration)


def arrivals_by_citizenship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly arrivals per country of citizenship."""
    return travel.arrivals_by_citizenship(open_lake(spark, source_dir).immigration)


def arrivals_by_visa_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per visa and mode, with visa subtotals and a grand total."""
    return travel.arrivals_by_visa_mode(open_lake(spark, source_dir).immigration)


def stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, shortest and longest stay per visa category."""
    return travel.stay_length_by_visa(open_lake(spark, source_dir).immigration)


def approx_stay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile stay per visa category."""
    return travel.approx_stay_quantiles(open_lake(spark, source_dir).immigration)


def approx_distinct_travelers_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct record ids per port and arrival month."""
    return travel.approx_distinct_travelers_by_port(open_lake(spark, source_dir).immigration)


def open_departures_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per port, arrivals without a recorded departure and their share."""
    return travel.open_departures_by_port(open_lake(spark, source_dir).immigration)


def airline_arrival_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of coded arrivals per airline code, and whether the Airline table knows it."""
    lake = open_lake(spark, source_dir)
    return travel.airline_arrival_share(lake.immigration, lake.airline)


def traveler_age_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per gender and ten-year age band."""
    return travel.traveler_age_gender(open_lake(spark, source_dir).immigration)


def arrivals_by_destination_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals and entry ports used per destination state."""
    return travel.arrivals_by_destination_state(open_lake(spark, source_dir).immigration)


def weekday_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per entry port and weekday of arrival, through the Time calendar."""
    lake = open_lake(spark, source_dir)
    return travel.weekday_arrivals(lake.immigration, lake.time)


def unmapped_travel_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw travel codes that no code list decodes, with record counts."""
    return travel.unmapped_travel_codes(read_raw(spark, source_dir, TRAVEL), CodeLists.read(spark, source_dir))


def duplicate_travel_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record ids found in more than one raw row, and whether the copies agree."""
    return travel.duplicate_travel_records(read_raw(spark, source_dir, TRAVEL))


def late_travel_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records filed in a later batch than their arrival month."""
    return travel.late_travel_records(read_raw(spark, source_dir, TRAVEL))


def travel_record_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of ten kinds of defect in the raw travel records."""
    return travel.travel_record_issues(read_raw(spark, source_dir, TRAVEL), CodeLists.read(spark, source_dir))


def reconcile_travel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch file, rows received versus rows the Immigration build keeps."""
    return travel.reconcile_travel_counts(read_raw(spark, source_dir, TRAVEL), CodeLists.read(spark, source_dir))


# --- quality profiles -------------------------------------------------------------------


def invalid_arrival_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted arrival dates that are missing or not real dates."""
    return quality.invalid_arrival_dates(read_raw(spark, source_dir, TRAVEL))


def invalid_pollution_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air-quality date texts that are missing or not real dates."""
    return quality.invalid_pollution_dates(read_raw(spark, source_dir, AIR_QUALITY))


def invalid_calendar_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing or invalid texts across all date sources of the calendar."""
    return quality.invalid_calendar_dates(
        read_raw(spark, source_dir, TRAVEL),
        read_raw(spark, source_dir, TEMPERATURE),
        read_raw(spark, source_dir, AIR_QUALITY),
    )


def validate_date_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct climate and air date text flagged valid or not."""
    return quality.validate_date_text(
        read_raw(spark, source_dir, TEMPERATURE), read_raw(spark, source_dir, AIR_QUALITY)
    )


def date_null_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each raw date source has a missing value."""
    return quality.date_null_presence(
        read_raw(spark, source_dir, TRAVEL),
        read_raw(spark, source_dir, TEMPERATURE),
        read_raw(spark, source_dir, AIR_QUALITY),
    )


def temperature_null_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure-text pairs of temperature rows missing a measure, with counts."""
    return quality.temperature_null_pairs(read_raw(spark, source_dir, TEMPERATURE))


def blank_temperature_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperature rows with a NULL or empty country, per kind."""
    return quality.blank_temperature_countries(read_raw(spark, source_dir, TEMPERATURE))


def blank_demographic_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographic rows with a NULL or empty city, per kind."""
    return quality.blank_demographic_cities(read_raw(spark, source_dir, DEMOGRAPHICS))


def blank_pollution_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air-quality rows with a NULL or empty city, per kind."""
    return quality.blank_pollution_cities(read_raw(spark, source_dir, AIR_QUALITY))


def airline_placeholder_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airlines whose code is missing or a dash, per kind."""
    return quality.airline_placeholder_codes(read_raw(spark, source_dir, AIRLINES))


def ambiguous_code_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes with more than one label in any code list."""
    return quality.ambiguous_code_labels(CodeLists.read(spark, source_dir))


def source_date_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct days and first/last day per date source and year."""
    lake = open_lake(spark, source_dir)
    return quality.source_date_coverage(lake.immigration, lake.worldtemp, lake.pollution)


# --- current records --------------------------------------------------------------------


def merge_travel_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per travel record over all batches: the stored table after the latest batch has
    been merged into the table of the earlier ones."""
    raw = read_raw(spark, source_dir, TRAVEL)
    root = _work_root(spark, source_dir, "current-records")
    newest = raw.agg(F.max(F.struct("i94yr", "i94mon", "src_file"))["src_file"]).first()[0]
    visitors.store_merged(spark, raw.where(F.col("src_file") != newest), root)
    return visitors.current_records(visitors.store_merged(spark, raw.where(F.col("src_file") == newest), root))


def city_visitor_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors present in each entry city on every day."""
    records = visitors.merge_batches(None, read_raw(spark, source_dir, TRAVEL).select(*visitors.STAY_COLUMNS))
    return visitors.city_visitor_stock(records, CodeLists.read(spark, source_dir).ports)


def traveler_air_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air quality in the entry city during each traveler's stay."""
    records = visitors.merge_batches(None, read_raw(spark, source_dir, TRAVEL).select(*visitors.STAY_COLUMNS))
    daily = air.city_daily_air_quality(open_lake(spark, source_dir).pollution)
    return visitors.traveler_air_exposure(records, CodeLists.read(spark, source_dir).ports, daily)


def visitor_air_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each air-quality index per visitor present in the city."""
    path = f"{_work_root(spark, source_dir, 'effects')}/panel"
    daily = air.city_daily_air_quality(open_lake(spark, source_dir).pollution)
    # The regression reads these rows several times.
    visitors.visitors_and_air(city_visitor_stock(spark, source_dir), daily).write.parquet(path)
    return visitors.visitor_air_effect(spark.read.parquet(path))


# --- prediction -------------------------------------------------------------------------


def predict_city_no2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily NO2 index per city from October 2016 on, predicted with and without traveler flows.
    The errors of both predictions are logged side by side."""
    lake = open_lake(spark, source_dir)
    root = _work_root(spark, source_dir, "forecasts")
    # Both models and the result read these rows, so they are computed once.
    forecast.city_day_features(lake.immigration, lake.demographic, lake.pollution).write.parquet(f"{root}/features")
    forecast.predict_city_no2(spark.read.parquet(f"{root}/features")).write.parquet(f"{root}/predictions")
    predictions = spark.read.parquet(f"{root}/predictions")
    errors = forecast.prediction_errors(predictions).first()
    log.info("root mean squared error of the NO2 index: %s from the air alone, %s with flows", *errors)
    return predictions


# --- comparisons over time and space ------------------------------------------------------


def air_quality_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods between lasting changes of each city's NO2 index."""
    return air.air_quality_breaks(open_lake(spark, source_dir).pollution)


def city_day_latest_air(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily traveler flows per city beside the latest air quality of the last seven days."""
    lake = open_lake(spark, source_dir)
    return flows.city_day_latest_air(lake.immigration, lake.pollution)


def city_warming_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warming per decade of each city, robust against extreme years."""
    return climate.city_warming_trend(open_lake(spark, source_dir).worldtemp)


def temperature_neighbor_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly temperatures of each place beside those of places within 1200 km."""
    return climate.temperature_neighbor_check(read_raw(spark, source_dir, TEMPERATURE))


def match_port_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry ports with the demographic cities that their labels mean, despite other spellings."""
    demographic = tables.build_demographic(read_raw(spark, source_dir, DEMOGRAPHICS))
    return ports.match_port_cities(CodeLists.read(spark, source_dir).ports, demographic)


def travel_batch_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each monthly batch departs from all earlier ones. The profiles are stored by batch, so a
    later batch only adds its own."""
    root = _work_root(spark, source_dir, "batch-profiles")
    write_table(drift.batch_profile(read_raw(spark, source_dir, TRAVEL)), root, drift.BATCH)
    return drift.batch_drift(read_table(spark, root))


def air_column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the air-quality readings that determine where a site lies and what it measures in."""
    path = f"{_work_root(spark, source_dir, 'dependencies')}/sites"
    # There are few sites, so the search doesn't read the measurements again.
    read_raw(spark, source_dir, AIR_QUALITY).select(*SITE_COLUMNS).distinct().write.parquet(path)
    found = column_dependencies(spark.read.parquet(path), SITE_COLUMNS)
    return found.select(F.concat_ws(", ", "determinant").alias("determinant"), "dependent")
