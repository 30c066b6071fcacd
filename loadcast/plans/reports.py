"""Analytical reports over clean readings and feature rows.

Each report is one or two grouped aggregations. Spark plans them with a
map-side partial aggregate, so the building that holds a large share of all
rows is summed within each task before anything is shuffled; distinct
counts are planned as a second, equally partial, aggregation level. Joins to
the building register happen after aggregation, on one row per building.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadcast.functions.calendar import day_of_week, hour_of_day, is_weekend, month_of_year, year_of
from loadcast.plans.clean import CLEAN_ROWS_CTE
from loadcast.plans.features import FEATURE_ROWS_CTE
from loadcast.sources.feeds import is_hourly_file


def building_season_profile(features: DataFrame) -> DataFrame:
    """Per building and season: mean energy and how far readings move from
    the meter's previous reading."""
    change = F.abs(F.col("energy") - F.col("energy_lag1"))
    return features.groupBy("building_code", "season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("energy").alias("mean_energy"),
        F.avg(change).alias("mean_abs_change"),
        F.max(change).alias("max_abs_change"),
    )


def holiday_effect(clean: DataFrame) -> DataFrame:
    """Per building (hourly feed): mean energy on holidays vs ordinary workdays."""
    hourly = clean.filter(is_hourly_file())
    holiday = F.col("holiday") == 1
    workday = (F.col("holiday") == 0) & (is_weekend(day_of_week("ts")) == 0)
    out = hourly.groupBy("building_code").agg(
        F.count_if(holiday).alias("n_holiday"),
        F.avg(F.when(holiday, F.col("energy"))).alias("mean_holiday"),
        F.count_if(workday).alias("n_workday"),
        F.avg(F.when(workday, F.col("energy"))).alias("mean_workday"),
    )
    ratio = F.when(F.col("mean_workday") != 0, F.col("mean_holiday") / F.col("mean_workday"))
    return out.withColumn("ratio", ratio)


def _slope(cov: str, var: str) -> Column:
    return F.when((F.col("n_days") >= 2) & (F.col(var) != 0), F.col(cov) / F.col(var))


def degree_day_sensitivity(clean: DataFrame) -> DataFrame:
    """Per meter: slope of daily energy on heating and on cooling degree days."""
    daily = clean.groupBy("meter_id", F.to_date("ts").alias("reading_date")).agg(
        F.sum("energy").alias("day_energy"),
        F.avg("hdd18_3").alias("day_hdd"),
        F.avg("cdd10").alias("day_cdd"),
        F.min("building_code").alias("building_code"),
    )
    per_meter = daily.groupBy("meter_id").agg(
        F.min("building_code").alias("building_code"),
        F.count(F.lit(1)).alias("n_days"),
        F.covar_samp("day_energy", "day_hdd").alias("_ch"),
        F.var_samp("day_hdd").alias("_vh"),
        F.covar_samp("day_energy", "day_cdd").alias("_cc"),
        F.var_samp("day_cdd").alias("_vc"),
    )
    return per_meter.select(
        "meter_id",
        "building_code",
        "n_days",
        _slope("_ch", "_vh").alias("hdd_slope"),
        _slope("_cc", "_vc").alias("cdd_slope"),
    )


def _weather_slopes(clean: DataFrame) -> DataFrame:
    """Per meter, by how much energy rises per heating and per cooling degree day, fitted together.

    Variances and covariances add up over tasks, so a large meter never lands in one. A column with a
    single value has slope 0; where both columns say nearly the same, only heating counts.
    """
    h, c = F.col("_h"), F.col("_c")
    sums = clean.groupBy("meter_id").agg(
        *[F.var_pop(x).alias(v) for x, v in (("hdd18_3", "_h"), ("cdd10", "_c"))],
        (F.min("hdd18_3") < F.max("hdd18_3")).alias("_heats"),
        (F.min("cdd10") < F.max("cdd10")).alias("_cools"),
        F.covar_pop("hdd18_3", "cdd10").alias("_hc"),
        F.covar_pop("energy", "hdd18_3").alias("_eh"),
        F.covar_pop("energy", "cdd10").alias("_ec"),
    )
    both = F.col("_heats") & F.col("_cools")
    apart = both & (F.abs("_hc") <= 0.99 * F.sqrt(h * c))
    rest = h * c - F.col("_hc") * F.col("_hc")
    hdd = F.when(apart, (F.col("_eh") * c - F.col("_ec") * F.col("_hc")) / rest).when(F.col("_heats"), F.col("_eh") / h)
    cdd = F.when(apart, (F.col("_ec") * h - F.col("_eh") * F.col("_hc")) / rest).when(~F.col("_heats") & F.col("_cools"), F.col("_ec") / c)
    return sums.select("meter_id", F.coalesce(hdd, F.lit(0.0)).alias("hdd_slope"), F.coalesce(cdd, F.lit(0.0)).alias("cdd_slope"))


def weather_normalised_consumption(clean: DataFrame, buildings: DataFrame) -> DataFrame:
    """Per building and month: energy without what each meter's readings owe to degree days.

    Readings are summed per building, meter and month before they meet the slopes and the register.
    """
    keys = ["building_code", "year", "month"]
    monthly = clean.groupBy("building_code", "meter_id", year_of("ts").alias("year"), month_of_year("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("energy").alias("energy"), F.sum("hdd18_3").alias("hdd"), F.sum("cdd10").alias("cdd")
    )
    weather = F.col("hdd_slope") * F.col("hdd") + F.col("cdd_slope") * F.col("cdd")
    totals = monthly.join(_weather_slopes(clean), "meter_id").groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("energy").alias("total_energy"), F.sum(weather).alias("weather_energy")
    )
    left = F.col("total_energy") - F.col("weather_energy")
    area = F.col("floor_area_m2")
    return totals.join(buildings.select("building_code", "climate_zone", "floor_area_m2"), "building_code", "left").select(
        *keys,
        "climate_zone",
        "n_rows",
        "total_energy",
        "weather_energy",
        left.alias("normalised_energy"),
        F.when((area > 0) & ~F.isnan(area), left / area).alias("normalised_per_m2"),
    )


def consumption_level_shifts(clean: DataFrame, least_days: int = 14) -> DataFrame:
    """Per meter, the day that best parts its daily levels into an earlier and a later mean, weather aside.

    Readings are summed per meter and day first, so a window holds one row per day of a meter. Both
    parts have ``least_days`` days or more; meters with too few days are left out. Levels that differ by
    rounding only count as equal.
    """
    days = clean.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.avg("energy").alias("energy"), F.avg("hdd18_3").alias("hdd"), F.avg("cdd10").alias("cdd")
    )
    level = F.col("energy") - F.col("hdd_slope") * F.col("hdd") - F.col("cdd_slope") * F.col("cdd")
    days = days.join(_weather_slopes(clean), "meter_id").select("meter_id", "day", "energy", level.alias("level"))

    meter = Window.partitionBy("meter_id")
    earlier = meter.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.max("level").over(meter) - F.min("level").over(meter)
    days = days.withColumns({
        "_n": F.count(F.lit(1)).over(meter),
        "_before": F.count(F.lit(1)).over(earlier),
        "_off": F.when(apart > 1e-9 * F.max(F.abs("energy")).over(meter), F.col("level") - F.avg("level").over(meter)).otherwise(0.0),
    })
    after = F.col("_n") - F.col("_before")
    days = days.withColumns({"_sum": F.sum("_off").over(earlier), "_uncut": F.sum(F.col("_off") * F.col("_off")).over(meter)})
    # By how much a cut before this day lowers the squared deviations.
    gain = F.when((F.col("_before") >= least_days) & (after >= least_days), F.col("_sum") * F.col("_sum") * (1 / F.col("_before") + 1 / after))
    days = days.withColumn("_gain", gain).withColumn("_best", F.max("_gain").over(meter))
    first = F.min(F.when(F.col("_gain") >= F.col("_best") - 1e-9 * F.col("_uncut"), F.col("day"))).over(meter)
    days = days.withColumn("shift_date", first).where(F.col("shift_date").isNotNull())

    is_before = F.col("day") < F.col("shift_date")
    explained = F.when(F.max("_uncut") > 0, F.least(F.max("_best") / F.max("_uncut"), F.lit(1.0)))
    return days.groupBy("meter_id", "shift_date").agg(
        F.count_if(is_before).alias("n_before"),
        F.count_if(~is_before).alias("n_after"),
        F.avg(F.when(is_before, F.col("level"))).alias("level_before"),
        F.avg(F.when(~is_before, F.col("level"))).alias("level_after"),
        explained.alias("explained"),
    ).select(
        "meter_id", "shift_date", "n_before", "n_after", "level_before", "level_after",
        (F.col("level_after") - F.col("level_before")).alias("change"), "explained",
    )


def normalised_category(col: str = "category") -> Column:
    """Trimmed, lower-cased category; NULL becomes 'unknown'."""
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("unknown"))


def energy_intensity_by_category(clean: DataFrame, buildings: DataFrame) -> DataFrame:
    """Energy per square metre by building category and year.

    Readings are first reduced to one row per building and year, so the join
    with the register is between two small tables whatever the reading
    volume, and the hot building's rows never meet in one task.
    """
    per_building = clean.groupBy("building_code", year_of("ts").alias("year")).agg(
        F.sum("energy").alias("energy")
    )
    register = buildings.filter(F.col("floor_area_m2").isNotNull()).select(
        "building_code", normalised_category().alias("category"), "floor_area_m2"
    )
    joined = per_building.join(register, on="building_code", how="inner")
    out = joined.groupBy("category", "year").agg(
        F.count(F.lit(1)).alias("n_buildings"),
        F.sum("energy").alias("total_energy"),
        F.sum("floor_area_m2").alias("total_area"),
    )
    return out.withColumn(
        "kwh_per_m2", F.when(F.col("total_area") != 0, F.col("total_energy") / F.col("total_area"))
    )


def peak_hours(clean: DataFrame, top: int = 10) -> DataFrame:
    """Per building (hourly feed), the ``top`` hours with the highest total energy.

    Totals are first aggregated per (building, hour); the ranking window
    then holds one row per distinct hour of a building, which the time span
    bounds whatever the number of readings.
    """
    hourly = clean.filter(is_hourly_file())
    totals = hourly.groupBy("building_code", "ts").agg(
        F.sum("energy").alias("total_energy"), F.countDistinct("meter_id").alias("n_meters")
    )
    w = Window.partitionBy("building_code").orderBy(F.desc("total_energy"), F.asc("ts"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("building_code", "rank", "ts", "total_energy", "n_meters")


def monthly_consumption_trend(clean: DataFrame) -> DataFrame:
    """Monthly energy per building and the change against a year earlier."""
    monthly = clean.groupBy(
        "building_code", year_of("ts").alias("year"), month_of_year("ts").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("energy").alias("total_energy"))
    month_index = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("building_code").orderBy(month_index).rangeBetween(-12, -12)
    previous = F.max("total_energy").over(w)
    return monthly.withColumn(
        "yoy_change", F.when(previous != 0, F.col("total_energy") / previous - 1)
    ).select("building_code", "year", "month", "n_rows", "total_energy", "yoy_change")


def temperature_band_consumption(clean: DataFrame, width: float = 5.0) -> DataFrame:
    """Mean energy per building in bands of air temperature (hourly feed)."""
    band = (F.lit(width) * F.floor(F.col("t2m") / F.lit(width))).cast("double")
    return (
        clean.filter(is_hourly_file())
        .groupBy("building_code", band.alias("band_low"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("energy").alias("mean_energy"),
            F.avg("t2m").alias("mean_t2m"),
        )
    )


def meter_summary(clean: DataFrame) -> DataFrame:
    """One row per meter: feed, building, time range, count and energy stats."""
    return clean.groupBy("meter_id").agg(
        F.when(F.bool_or(is_hourly_file()), "hourly").otherwise("legacy").alias("feed"),
        F.min("building_code").alias("building_code"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("energy").alias("mean_energy"),
        F.max("energy").alias("max_energy"),
    )


def daily_energy_rollup(clean: DataFrame) -> DataFrame:
    """Per meter and day: count, total, mean, minimum and maximum energy."""
    return clean.groupBy("meter_id", F.to_date("ts").alias("reading_date")).agg(
        F.min("building_code").alias("building_code"),
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("energy").alias("total_energy"),
        F.avg("energy").alias("mean_energy"),
        F.min("energy").alias("min_energy"),
        F.max("energy").alias("max_energy"),
    )


def hourly_load_profile(clean: DataFrame) -> DataFrame:
    """Mean energy per building by hour of day, weekdays and weekends apart."""
    return (
        clean.filter(is_hourly_file())
        .groupBy(
            "building_code",
            is_weekend(day_of_week("ts")).alias("is_weekend"),
            hour_of_day("ts").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("meter_id").alias("n_meters"),
            F.avg("energy").alias("mean_energy"),
        )
    )


def daily_active_meters(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact reading count and an estimate of distinct meters.

    ``approx_count_distinct`` keeps a HyperLogLog++ sketch per day, a
    fixed-size partial aggregate, instead of every meter id.
    """
    return clean.groupBy(F.to_date("ts").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("meter_id", rsd).alias("approx_meters"),
    )


def naive_forecast_by_meter(features: DataFrame) -> DataFrame:
    """Per meter: error of predicting each reading by the previous one."""
    d = F.col("energy") - F.col("energy_lag1")
    return features.groupBy("meter_id").agg(
        F.min("building_code").alias("building_code"),
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.avg(F.abs(d)).alias("mae"),
        F.avg("energy").alias("mean_energy"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports, over views named after the tables.

_HOURLY = "file_name LIKE 'feeds/hourly/%'"
_WORKDAY = "holiday = 0 AND dayofweek(ts) NOT IN (0, 6)"

BUILDING_SEASON_PROFILE_SQL = FEATURE_ROWS_CTE + (
    "SELECT building_code, season, count(*) AS n_rows, avg(energy) AS mean_energy, "
    "avg(abs(energy - energy_lag1)) AS mean_abs_change, max(abs(energy - energy_lag1)) AS max_abs_change "
    "FROM feature_rows GROUP BY building_code, season"
)

HOLIDAY_EFFECT_SQL = CLEAN_ROWS_CTE + (
    "SELECT building_code, n_holiday, mean_holiday, n_workday, mean_workday, "
    "CASE WHEN mean_workday <> 0 THEN mean_holiday / mean_workday END AS ratio FROM ("
    "SELECT building_code, count(*) FILTER (WHERE holiday = 1) AS n_holiday, "
    "avg(energy) FILTER (WHERE holiday = 1) AS mean_holiday, "
    f"count(*) FILTER (WHERE {_WORKDAY}) AS n_workday, avg(energy) FILTER (WHERE {_WORKDAY}) AS mean_workday "
    f"FROM clean_rows WHERE {_HOURLY} GROUP BY building_code)"
)

DEGREE_DAY_SENSITIVITY_SQL = CLEAN_ROWS_CTE + (
    ", daily AS (SELECT meter_id, CAST(ts AS DATE) AS d, sum(energy) AS e, avg(hdd18_3) AS h, "
    "avg(cdd10) AS c, min(building_code) AS b FROM clean_rows GROUP BY meter_id, CAST(ts AS DATE))\n"
    "SELECT meter_id, min(b) AS building_code, count(*) AS n_days, "
    "CASE WHEN count(*) >= 2 AND var_samp(h) <> 0 THEN covar_samp(e, h) / var_samp(h) END AS hdd_slope, "
    "CASE WHEN count(*) >= 2 AND var_samp(c) <> 0 THEN covar_samp(e, c) / var_samp(c) END AS cdd_slope "
    "FROM daily GROUP BY meter_id"
)

_SLOPES_CTE = (
    ", sums AS (SELECT meter_id, var_pop(hdd18_3) AS h, var_pop(cdd10) AS c, min(hdd18_3) < max(hdd18_3) AS heats, "
    "min(cdd10) < max(cdd10) AS cools, covar_pop(hdd18_3, cdd10) AS hc, covar_pop(energy, hdd18_3) AS eh, "
    "covar_pop(energy, cdd10) AS ec FROM clean_rows GROUP BY meter_id),\n"
    "kinds AS (SELECT *, heats AND cools AND abs(hc) <= 0.99 * sqrt(h * c) AS apart FROM sums),\n"
    "slopes AS (SELECT meter_id, CASE WHEN apart THEN (eh * c - ec * hc) / (h * c - hc * hc) WHEN heats THEN eh / h ELSE 0 END AS b1, "
    "CASE WHEN apart THEN (ec * h - eh * hc) / (h * c - hc * hc) WHEN cools AND NOT heats THEN ec / c ELSE 0 END AS b2 FROM kinds)\n"
)

WEATHER_NORMALISED_CONSUMPTION_SQL = CLEAN_ROWS_CTE + _SLOPES_CTE + (
    ", totals AS (SELECT building_code, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS n_rows, "
    "sum(energy) AS total_energy, sum(b1 * hdd18_3 + b2 * cdd10) AS weather_energy "
    "FROM clean_rows JOIN slopes USING (meter_id) GROUP BY ALL)\n"
    "SELECT building_code, year, month, climate_zone, n_rows, total_energy, weather_energy, "
    "total_energy - weather_energy AS normalised_energy, CASE WHEN floor_area_m2 > 0 AND NOT isnan(floor_area_m2) "
    "THEN (total_energy - weather_energy) / floor_area_m2 END AS normalised_per_m2 "
    "FROM totals LEFT JOIN (SELECT building_code, climate_zone, floor_area_m2 FROM buildings) USING (building_code)"
)

CONSUMPTION_LEVEL_SHIFTS_SQL = CLEAN_ROWS_CTE + _SLOPES_CTE + (
    ", days AS (SELECT meter_id, CAST(ts AS DATE) AS day, avg(energy - b1 * hdd18_3 - b2 * cdd10) AS level "
    "FROM clean_rows JOIN slopes USING (meter_id) GROUP BY ALL),\n"
    "cuts AS (SELECT c.meter_id, c.day, count(*) FILTER (d.day < c.day) AS n_before, count(*) FILTER (d.day >= c.day) AS n_after, "
    "avg(d.level) FILTER (d.day < c.day) AS level_before, avg(d.level) FILTER (d.day >= c.day) AS level_after, "
    "var_pop(d.level) FILTER (d.day < c.day) AS v_before, var_pop(d.level) FILTER (d.day >= c.day) AS v_after, "
    "var_pop(d.level) * count(*) AS uncut, max(d.level) - min(d.level) > 1e-9 AS differ "
    "FROM days c JOIN days d USING (meter_id) GROUP BY c.meter_id, c.day),\n"
    "cut_sums AS (SELECT *, n_before * v_before + n_after * v_after AS cut FROM cuts WHERE n_before >= 14 AND n_after >= 14),\n"
    "best AS (SELECT *, min(cut) OVER (PARTITION BY meter_id) AS least FROM cut_sums)\n"
    "SELECT meter_id, day AS shift_date, n_before, n_after, level_before, level_after, level_after - level_before AS change, "
    "CASE WHEN differ THEN 1 - least / uncut END AS explained FROM best WHERE cut <= least + 1e-9 * uncut OR NOT differ "
    "QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY day) = 1"
)

ENERGY_INTENSITY_BY_CATEGORY_SQL = CLEAN_ROWS_CTE + (
    ", per_building AS (SELECT building_code, CAST(year(ts) AS INTEGER) AS year, sum(energy) AS e "
    "FROM clean_rows GROUP BY building_code, year(ts)),\n"
    "register AS (SELECT building_code, coalesce(lower(trim(category)), 'unknown') AS category, floor_area_m2 "
    "FROM buildings WHERE floor_area_m2 IS NOT NULL)\n"
    "SELECT category, year, count(*) AS n_buildings, sum(e) AS total_energy, sum(floor_area_m2) AS total_area, "
    "CASE WHEN sum(floor_area_m2) <> 0 THEN sum(e) / sum(floor_area_m2) END AS kwh_per_m2 "
    "FROM per_building JOIN register USING (building_code) GROUP BY category, year"
)

PEAK_HOURS_TOP10_SQL = CLEAN_ROWS_CTE + (
    ", totals AS (SELECT building_code, ts, sum(energy) AS total_energy, count(DISTINCT meter_id) AS n_meters "
    f"FROM clean_rows WHERE {_HOURLY} GROUP BY building_code, ts),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY building_code ORDER BY total_energy DESC, ts) AS r "
    "FROM totals)\n"
    "SELECT building_code, CAST(r AS INTEGER) AS rank, ts, total_energy, n_meters FROM ranked WHERE r <= 10"
)

MONTHLY_CONSUMPTION_TREND_SQL = CLEAN_ROWS_CTE + (
    ", monthly AS (SELECT building_code, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, "
    "count(*) AS n_rows, sum(energy) AS total_energy FROM clean_rows GROUP BY building_code, year(ts), month(ts))\n"
    "SELECT m.building_code, m.year, m.month, m.n_rows, m.total_energy, "
    "CASE WHEN p.total_energy <> 0 THEN m.total_energy / p.total_energy - 1 END AS yoy_change "
    "FROM monthly m LEFT JOIN monthly p ON p.building_code = m.building_code AND p.year = m.year - 1 "
    "AND p.month = m.month"
)

TEMPERATURE_BAND_CONSUMPTION_SQL = CLEAN_ROWS_CTE + (
    "SELECT building_code, CAST(5 * floor(t2m / 5) AS DOUBLE) AS band_low, count(*) AS n_rows, "
    f"avg(energy) AS mean_energy, avg(t2m) AS mean_t2m FROM clean_rows WHERE {_HOURLY} "
    "GROUP BY building_code, CAST(5 * floor(t2m / 5) AS DOUBLE)"
)

METER_SUMMARY_SQL = CLEAN_ROWS_CTE + (
    f"SELECT meter_id, CASE WHEN bool_or({_HOURLY}) THEN 'hourly' ELSE 'legacy' END AS feed, "
    "min(building_code) AS building_code, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows, "
    "avg(energy) AS mean_energy, max(energy) AS max_energy FROM clean_rows GROUP BY meter_id"
)

DAILY_ENERGY_ROLLUP_SQL = CLEAN_ROWS_CTE + (
    "SELECT meter_id, CAST(ts AS DATE) AS reading_date, min(building_code) AS building_code, "
    "count(*) AS n_readings, sum(energy) AS total_energy, avg(energy) AS mean_energy, "
    "min(energy) AS min_energy, max(energy) AS max_energy FROM clean_rows GROUP BY meter_id, CAST(ts AS DATE)"
)

HOURLY_LOAD_PROFILE_SQL = CLEAN_ROWS_CTE + (
    "SELECT building_code, CAST(CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, "
    "CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_rows, count(DISTINCT meter_id) AS n_meters, "
    f"avg(energy) AS mean_energy FROM clean_rows WHERE {_HOURLY} GROUP BY ALL"
)

NAIVE_FORECAST_BY_METER_SQL = FEATURE_ROWS_CTE + (
    "SELECT meter_id, min(building_code) AS building_code, count(*) AS n, "
    "sqrt(avg((energy - energy_lag1) * (energy - energy_lag1))) AS rmse, avg(abs(energy - energy_lag1)) AS mae, "
    "avg(energy) AS mean_energy FROM feature_rows GROUP BY meter_id"
)

COMPLETE_HOURLY_SERIES_SQL = CLEAN_ROWS_CTE + (
    ", hours AS (SELECT meter_id, date_trunc('hour', ts) AS hour_start, arg_max(energy, (received_at, file_name, line_no)) AS energy "
    f"FROM clean_rows WHERE {_HOURLY} GROUP BY ALL),\n"
    "steps AS (SELECT *, lag(hour_start) OVER w AS last_hour, lag(energy) OVER w AS last_energy FROM hours "
    "WINDOW w AS (PARTITION BY meter_id ORDER BY hour_start)),\n"
    "gaps AS (SELECT *, coalesce(date_diff('hour', last_hour, hour_start) - 1, 0) AS gap FROM steps)\n"
    "SELECT meter_id, hour_start, energy, false AS is_filled, CAST(0 AS BIGINT) AS gap_hours FROM gaps UNION ALL "
    "SELECT meter_id, last_hour + to_hours(CAST(i AS INTEGER)), last_energy + (energy - last_energy) * i / (gap + 1), true, gap "
    "FROM (SELECT *, unnest(range(1, gap + 1)) AS i FROM gaps WHERE gap > 0)"
)
