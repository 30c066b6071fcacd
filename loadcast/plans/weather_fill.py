"""Cleaning that fills in missing weather instead of dropping the reading.

Meters of one building share its weather, so a missing value is taken from the building's readings
of the same day that are at most an hour away: their median. Only delivered values count. Energy
and the holiday flag are never filled in.

Only rows with gaps, and the readings around them, are shuffled to find the medians; all other rows
pass straight through. Equal values are counted before they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.operators.cleaning import complete_predicate, is_missing, sigma_filter_sequential
from loadcast.plans.clean import PARSED_ROWS_CTE, RAW_ROWS_CTE, SIGMA_CTES, missing_sql, parsed_readings
from loadcast.schema import CLEAN_COLUMNS, MEASURES, REQUIRED_VALUES
from loadcast.sources.tables import write_and_reload, write_table

WEATHER = [c for c in MEASURES if c != "energy"]


def nearby_medians(rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per building and time in ``gaps``: a map from each measure missing there to its median in ``rows``.

    ``gaps`` has ``building_code``, ``ts`` and ``filled``, the names of missing measures. A measure
    that no reading around that time has is left out of the map.
    """
    hour = ["building_code", "_day", "_hour"]
    around = F.explode(F.sequence(F.hour("ts") - 1, F.hour("ts") + 1)).alias("_hour")
    wanted = gaps.select("building_code", F.col("ts"), F.explode("filled").alias("_measure")).distinct()
    wanted = wanted.select("building_code", F.col("ts").alias("_at"), "_measure", F.to_date("ts").alias("_day"), around)

    values = F.explode(F.array(*[F.struct(F.lit(c).alias("_measure"), F.when(~is_missing(rows, c), F.col(c)).alias("_value")) for c in WEATHER]))
    near = rows.withColumns({"_day": F.to_date("ts"), "_hour": F.hour("ts")}).join(wanted.select(hour).distinct(), hour, "left_semi")
    given = near.select(*hour, "ts", values.alias("v")).select(*hour, "ts", "v.*").where("_value IS NOT NULL")
    given = given.groupBy(*hour, "ts", "_measure", "_value").agg(F.count(F.lit(1)).alias("_n"))

    an_hour = F.make_dt_interval(hours=F.lit(1))
    close = F.col("ts").between(F.col("_at") - an_hour, F.col("_at") + an_hour)
    medians = wanted.join(given, [*hour, "_measure"]).where(close).groupBy("building_code", "_at", "_measure")
    medians = medians.agg(F.percentile("_value", 0.5, F.col("_n")).alias("_median"))
    entries = F.map_from_entries(F.collect_list(F.struct("_measure", "_median")))
    return medians.groupBy("building_code", F.col("_at").alias("ts")).agg(entries.alias("_medians"))


def clean_with_filled_weather(raw: DataFrame, folder: str) -> None:
    """Clean stacked readings into ``folder``/clean_filled_weather, with ``filled`` naming each row's filled measures."""
    parsed = parsed_readings(raw).where(F.col("ts").isNotNull()).distinct()
    missing = F.array_compact(F.array(*[F.when(is_missing(parsed, c), F.lit(c)) for c in WEATHER]))
    rows = write_and_reload(parsed.withColumn("filled", missing), f"{folder}/delivered")

    usable = rows.where(complete_predicate(rows, ["energy", "holiday"]))
    whole, gaps = usable.where(F.size("filled") == 0), usable.where(F.size("filled") > 0)
    found = gaps.join(nearby_medians(rows, gaps), ["building_code", "ts"], "left")
    found = found.withColumns({c: F.when(is_missing(rows, c), F.col("_medians")[c]).otherwise(F.col(c)) for c in WEATHER})
    found = found.where(complete_predicate(rows, REQUIRED_VALUES))

    columns = [*CLEAN_COLUMNS, "filled"]
    complete = write_and_reload(whole.select(columns).unionByName(found.select(columns)), f"{folder}/complete")
    kept, _ = sigma_filter_sequential(complete)
    write_table(kept, f"{folder}/clean_filled_weather")


# Reference SQL (DuckDB): one table of medians per measure.


def _medians_sql(c: str) -> str:
    return (
        f"near_{c} AS (SELECT g.building_code, g.ts, median(d.{c}) AS m FROM "
        f"(SELECT DISTINCT building_code, ts FROM delivered WHERE {missing_sql(c)}) g JOIN delivered d "
        "ON d.building_code = g.building_code AND CAST(d.ts AS DATE) = CAST(g.ts AS DATE) "
        f"AND d.ts BETWEEN g.ts - INTERVAL 1 HOUR AND g.ts + INTERVAL 1 HOUR WHERE NOT {missing_sql('d.' + c)} GROUP BY ALL)"
    )


_FILLED = ", ".join(f"CASE WHEN {missing_sql('d.' + c)} THEN near_{c}.m ELSE d.{c} END AS {c}" for c in WEATHER)
_NAMES = ", ".join(f"CASE WHEN {missing_sql('d.' + c)} THEN '{c}' END" for c in WEATHER)

CLEAN_WITH_FILLED_WEATHER_SQL = (
    f"WITH {RAW_ROWS_CTE},\n{PARSED_ROWS_CTE},\ndelivered AS (SELECT DISTINCT * FROM parsed_rows WHERE ts IS NOT NULL),\n"
    + ",\n".join(_medians_sql(c) for c in WEATHER)
    + f",\nfilled_rows AS (SELECT d.* REPLACE ({_FILLED}), list_filter([{_NAMES}], lambda x: x IS NOT NULL) AS filled FROM delivered d "
    + " ".join(f"LEFT JOIN near_{c} ON near_{c}.building_code = d.building_code AND near_{c}.ts = d.ts" for c in WEATHER)
    + "),\ndistinct_rows AS (SELECT * FROM filled_rows WHERE NOT ("
    + " OR ".join(missing_sql(c) for c in REQUIRED_VALUES)
    + f")),\n{SIGMA_CTES}\nSELECT * FROM clean_rows"
)
