"""Jobs around the saved and the leak-free models: stored predictions, next readings, a backtest, and input importance."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.calendar import day_of_week, hour_of_day
from loadcast.functions.keyed_random import keyed_uniform
from loadcast.functions.weather import temp_avg
from loadcast.operators import models
from loadcast.operators.sequence import numbered
from loadcast.schema import LINE_KEY, MODEL_INPUTS
from loadcast.sources.feeds import is_hourly_file


DAY_AHEAD_INPUTS = ["energy_1d", "energy_1w", "hour", "day_of_week"]


def score_features(features: DataFrame, base: PipelineModel, seasonal: PipelineModel) -> DataFrame:
    """Every feature row with the predictions of both models, in one pass."""
    keep = [*LINE_KEY, "meter_id", "ts", "season", "energy"]
    first = models.predict(base, features, [*keep, *MODEL_INPUTS]).withColumnRenamed("prediction", "prediction_v1")
    return models.predict(seasonal, first, [*keep, "prediction_v1"]).withColumnRenamed("prediction", "prediction_v2")


def next_reading_inputs(clean: DataFrame) -> DataFrame:
    """One row per meter: the model's inputs for the reading that comes next, from the last three.

    Each task keeps a meter's last three rows before anything is shuffled.
    """
    last = Window.partitionBy("meter_id").orderBy(F.desc("ts"), F.desc("file_name"), F.desc("line_no"))
    rows = clean.select("meter_id", "building_code", "ts", *LINE_KEY, "energy", "holiday", "hdd18_3", temp_avg().alias("temp_avg"))
    rows = rows.withColumn("back", F.row_number().over(last)).where(F.col("back") <= 3)

    def from_row(back: int, column: str) -> Column:
        return F.max(F.when(F.col("back") == back, F.col(column)))

    hourly = from_row(1, "hourly")
    ts = from_row(1, "ts")
    return rows.withColumn("hourly", is_hourly_file()).groupBy("meter_id").agg(
        from_row(1, "building_code").alias("building_code"),
        ts.alias("last_ts"),
        (ts + F.when(hourly, F.make_dt_interval(hours=F.lit(1))).otherwise(F.make_dt_interval(days=F.lit(1)))).alias("next_ts"),
        F.avg("energy").alias("energy_ma_3"),
        from_row(1, "energy").alias("energy_lag1"),
        from_row(2, "energy").alias("energy_lag2"),
        F.stddev_samp("energy").alias("energy_std_3"),
        *[from_row(1, c).alias(c) for c in ("holiday", "hdd18_3", "temp_avg")],
    )


def forecast_next_reading(clean: DataFrame, leak_free: PipelineModel) -> DataFrame:
    """Each meter's next reading as the leak-free model sees it; NULL where the series is too short."""
    inputs = next_reading_inputs(clean)
    whole = F.lit(True)
    for c in MODEL_INPUTS:
        whole = whole & F.col(c).isNotNull()
    short = inputs.where(~whole).withColumn("prediction", F.lit(None).cast("double"))
    return models.predict(leak_free, inputs.where(whole), inputs.columns).unionByName(short)


def day_ahead_hours(series: DataFrame) -> DataFrame:
    """Each hour of complete hourly series, and the 24 hours after each series, with the inputs of a day-ahead forecast.

    ``is_real`` marks hours that were read and whose earlier hours were read too; the hours to come have no ``energy``.
    """
    key = ["meter_id", "hour_start"]

    def later(hours: int | Column) -> Column:
        return (F.col("hour_start") + F.make_dt_interval(hours=F.lit(hours))).alias("hour_start")

    last = series.groupBy("meter_id").agg(F.max("hour_start").alias("hour_start"))
    coming = last.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(24)))).select("meter_id", later(F.col("_ahead")))
    hours = series.select(*key, "energy", (~F.col("is_filled")).alias("is_real")).unionByName(coming, allowMissingColumns=True)
    for name, back in (("energy_1d", 24), ("energy_1w", 7 * 24)):
        earlier = series.select("meter_id", later(back), F.col("energy").alias(name), (~F.col("is_filled")).alias("_real"))
        hours = hours.join(earlier, key, "left").withColumn("is_real", F.coalesce(F.col("is_real") & F.col("_real"), F.lit(False))).drop("_real")
    return hours.withColumns({"hour": hour_of_day("hour_start"), "day_of_week": day_of_week("hour_start")})


def forecast_next_day(hours: DataFrame, model: PipelineModel | None) -> DataFrame:
    """The hours to come in ``hours`` with their forecast; NULL where an earlier hour is missing or no model could be fitted."""
    coming = hours.where(F.col("energy").isNull()).drop("energy", "is_real")
    whole = F.col("energy_1d").isNotNull() & F.col("energy_1w").isNotNull()
    if model is None:
        return coming.withColumn("prediction", F.lit(None).cast("double"))
    short = coming.where(~whole).withColumn("prediction", F.lit(None).cast("double"))
    return models.predict(model, coming.where(whole), coming.columns).unionByName(short)


def time_until_share(rows: DataFrame, share: tuple[int, int] = (4, 5), ts: str = "ts") -> datetime | None:
    """The least time with at least ``share`` of all rows at or before it; None without rows.

    Rows are counted per day, and then per time within the one day that matters.
    """
    days = sorted(rows.groupBy(F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("n")).collect())
    of, out_of = share
    total, before = sum(r["n"] for r in days), 0
    for r in days:
        if out_of * (before + r["n"]) >= of * total:
            times = rows.where(F.to_date(ts) == F.lit(r["day"])).groupBy(ts).agg(F.count(F.lit(1)).alias("n")).collect()
            for time, n in sorted(times):
                before += n
                if out_of * before >= of * total:
                    return time
        before += r["n"]
    return None


def backtest_by_month(features: DataFrame, model: PipelineModel, trained_until: datetime) -> DataFrame:
    """How far the model and a naive forecast are off in each month after ``trained_until``."""
    until = F.lit(trained_until).cast("timestamp_ntz")
    later = models.predict(model, features.where(F.col("ts") > until), ["year", "month", "energy", "energy_lag1"])
    off, naive = F.col("energy") - F.col("prediction"), F.col("energy") - F.col("energy_lag1")
    return later.groupBy("year", "month").agg(
        F.max(until).alias("trained_until"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("energy").alias("mean_energy"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"),
        F.sqrt(F.avg(off * off)).alias("rmse"),
        F.avg(F.abs(off)).alias("mae"),
    )


def with_other_row(rows: DataFrame, columns: list[str], seed: int = 42) -> DataFrame:
    """Add ``other``, a struct of ``columns`` from a row drawn at random; each row is drawn once.

    Rows are numbered twice, by key and by a keyed draw, and equal numbers meet.
    """
    own = numbered(rows, LINE_KEY, "_n")
    drawn = rows.select(F.struct(*columns).alias("other"), *LINE_KEY, keyed_uniform(seed, "exchange", LINE_KEY).alias("_draw"))
    return own.join(numbered(drawn, ["_draw", *LINE_KEY], "_n").select("_n", "other"), "_n").drop("_n")


def input_importance(test: DataFrame, model: PipelineModel, version: str, inputs: list[str], rmse: float) -> DataFrame:
    """By how much the error on ``test`` (with ``other``) rises when one input comes from the other row.

    All inputs are scored in one pass, with a copy of each test row for every input.
    """
    squared = (F.col("energy") - F.col("prediction")) ** 2
    base = model.transform(test).select("energy", "other", *inputs, squared.alias("_squared"))
    changed = [
        F.struct(F.lit(name).alias("input_name"), *[(F.col(f"other.{c}") if c == name else F.col(c)).alias(c) for c in inputs]) for name in inputs
    ]
    copies = base.select("energy", "_squared", F.explode(F.array(*changed)).alias("c")).select("energy", "_squared", "c.*")
    scored = model.transform(copies).groupBy("input_name").agg(F.count(F.lit(1)).alias("n_test"), F.avg(squared - F.col("_squared")).alias("_rise"))
    before = F.lit(rmse)
    after = F.when(F.col("_rise") == 0, before).otherwise(F.sqrt(F.greatest(before * before + F.col("_rise"), F.lit(0.0))))
    return scored.select(
        F.lit(version).alias("model_version"), "input_name", "n_test", before.alias("rmse"), after.alias("shuffled_rmse"), (after - before).alias("rmse_rise")
    )
