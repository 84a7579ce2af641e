"""citylake: a Spark data lake of travel, climate, demographic and air-quality data.

The package turns raw monthly travel batches, code lists, city temperatures, city
demographics, site air-quality readings and an airline registry into six curated
Parquet tables (Immigration, WorldTemp, Demographic, Pollution, Airline, Time), and
answers questions over them: how a city's population, adjusted for daily arrivals
and departures, moves alongside its air quality, plus travel, climate and quality
reports.

Layout:

* ``functions``  - column expressions (date conversion, date-text validation, casts, labels)
* ``operators``  - reusable DataFrame -> DataFrame steps (lookups, cleaning, trends, ranking)
* ``sources``    - raw readers (Parquet, CSV, SAS) and lake table readers/writers
* ``plans``      - table builders and analytic queries composed from the above
* ``streaming``  - Structured Streaming ingest and incremental aggregates
* ``jobs``       - one entry point per query, taking ``(spark, source_dir)``
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
