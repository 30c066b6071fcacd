"""The cleaning job: both raw feeds to one clean readings table.

Stages, in order:

1. ``raw``: both feeds read with the declared schema and stacked by name.
2. ``complete``: the time text parsed into ``ts``; rows with NULL or NaN in
   ``ts``, ``holiday`` or any measure dropped.
3. ``distinct``: whole-row copies dropped (compared after parsing).
4. ``outliers_removed``: the sequential three-sigma filter over the measures,
   pooled over all meters and both feeds.

The ``distinct`` stage is written once and every sigma step aggregates over
that table, so the ten sequential bound computations do not re-read and
re-parse the raw feeds. Row counts for the audit are observed while the
stage tables are written, after the shuffle, where a task that runs again
after a lost executor counts once; raw lines are counted from the files' footers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadcast.operators.cleaning import (
    SigmaStep,
    column_spreads,
    complete_predicate,
    inside,
    likely_ranges,
    sigma_filter_sequential,
    split_common,
    with_parsed_time,
)
from loadcast.schema import CLEAN_COLUMNS, FEED_TABLES, LINE_KEY, MEASURES, REQUIRED_VALUES
from loadcast.sources.csv_exports import read_csv_feeds
from loadcast.sources.feeds import check_feed_schema, raw_readings, read_table
from loadcast.sources.tables import write_and_reload

STAGES = ["raw", "complete", "distinct", "outliers_removed"]
#: About so many rows are compared by one task when copies are dropped.
ROWS_PER_PART = 200_000


def parsed_readings(raw: DataFrame, extra_measures: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows with ``date`` replaced by the parsed ``ts``, clean column order, then ``extra_measures``."""
    return with_parsed_time(raw).select(*CLEAN_COLUMNS, *extra_measures)


def complete_readings(parsed: DataFrame, extra_measures: tuple[str, ...] = ()) -> DataFrame:
    return parsed.filter(complete_predicate(parsed, ["ts", *REQUIRED_VALUES, *extra_measures]))


def counted_copies(rows: DataFrame, about: int) -> DataFrame:
    """The different rows, with their number of ``_copies``; ``about`` is how many rows there are at most.

    Few rows are copies, so looking for them within each task that reads a feed finds little and holds nearly all
    its rows in memory. Many rows are dealt out by line first, and compared in parts of bounded size.
    """
    parts = -(-about // ROWS_PER_PART)
    dealt = rows.repartition(parts, *LINE_KEY) if parts > rows.sparkSession.sparkContext.defaultParallelism else rows
    return dealt.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))


@dataclass
class CleanResult:
    clean: DataFrame
    distinct: DataFrame
    counts: dict[str, int]
    sigma_steps: list[SigmaStep] = field(default_factory=list)
    clean_path: str = ""
    distinct_path: str = ""


def stage_counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(name, i + 1, int(counts[name])) for i, name in enumerate(STAGES)]
    return spark.createDataFrame(rows, "stage string, stage_order int, n_rows bigint")


def run_clean(
    spark: SparkSession,
    data_dir: str,
    clean_path: str,
    distinct_path: str,
    measures: list[str] | None = None,
) -> CleanResult:
    """Clean the feeds of ``data_dir`` and write the clean table to ``clean_path``.

    ``distinct_path`` receives the de-duplicated, pre-outlier stage, which the
    sigma passes read. Both are replaced if they exist.
    """
    for name in FEED_TABLES.values():
        check_feed_schema(read_table(spark, data_dir, name), name)
    return clean_feeds(raw_readings(spark, data_dir), clean_path, distinct_path, measures)


def clean_csv_exports(spark: SparkSession, exports: str, folder: str, extra_measures: tuple[str, ...] = ()) -> DataFrame:
    """Clean the CSV exports under ``exports``, with ``extra_measures`` as further measures, the last to be filtered.

    Text is parsed once: the typed rows are kept in ``folder``, beside the clean table.
    """
    raw = write_and_reload(read_csv_feeds(spark, exports, extra_measures), f"{folder}/raw")
    return clean_feeds(raw, f"{folder}/clean_readings", f"{folder}/distinct_readings", extra_measures=extra_measures).clean


def clean_feeds(
    raw: DataFrame, clean_path: str, distinct_path: str, measures: list[str] | None = None, extra_measures: tuple[str, ...] = ()
) -> CleanResult:
    """Clean stacked readings that have the declared columns and ``extra_measures``."""
    parsed = parsed_readings(raw, extra_measures)
    n_raw = raw.count()
    copies = counted_copies(complete_readings(parsed, extra_measures), n_raw)
    distinct_rows = Observation("cleaning_distinct")
    observed = copies.observe(
        distinct_rows, F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_copies"), F.lit(0)).alias("complete")
    )
    distinct = write_and_reload(observed.drop("_copies"), distinct_path)
    filtered, steps = sigma_filter_sequential(distinct, [*(measures or MEASURES), *extra_measures])
    kept = Observation("cleaning_kept")
    clean = write_and_reload(filtered.observe(kept, F.count(F.lit(1)).alias("n")), clean_path)
    counts = {
        "raw": n_raw,
        "complete": distinct_rows.get["complete"],
        "distinct": distinct_rows.get["n"],
        "outliers_removed": kept.get["n"],
    }
    return CleanResult(clean, distinct, counts, steps, clean_path, distinct_path)


def sigma_filter_until_stable(
    df: DataFrame, measures: list[str] | None = None, k: float = 3.0
) -> tuple[DataFrame, int]:
    """Repeat the sequential sigma pass until a full pass removes nothing.

    ``df`` has no missing measures. Returns the survivors and the number of passes, the last one
    (that removed nothing) included. Every pass but the last removes a row, so the loop ends by itself.

    Range predicates on one column combine into a single interval, so the kept rows are always the
    input filtered by at most one range per column: nothing is rewritten, and the ranges can be
    pushed into the Parquet scan.

    One aggregation gives the spread of all remaining columns. It is what the sequential pass would
    see up to the first column whose range leaves out its least or greatest value. That column's
    range is applied, and the pass goes on after it.

    Rows well inside every range are represented by their spread alone, and passes read the outer rows
    only. A sample shows at first where the ranges will lie. Should a range ever reach the inner rows, they are read again.
    """
    measures = measures or MEASURES
    bounds: dict[str, tuple[float, float]] = {}
    outer, inner = split_common(df, measures, likely_ranges(df, measures, k, until_stable=True))
    passes, removed = 0, True
    try:
        while removed:
            passes, removed, i = passes + 1, False, 0
            if inner is None:
                core = {c: (lo + (hi - lo) / 10, hi - (hi - lo) / 10) for c, (lo, hi) in bounds.items()}
                outer, inner = split_common(df.where(inside(bounds)), measures, core)
            while i < len(measures):
                spreads = column_spreads(outer.where(inside(bounds)), measures[i:])
                for c, spread in spreads.items():
                    i += 1
                    spread = spread.merged(inner[c]) if inner else spread
                    if not spread.stddev:
                        continue
                    lo, hi = spread.mean - k * spread.stddev, spread.mean + k * spread.stddev
                    old = bounds.get(c, (lo, hi))
                    bounds[c] = max(lo, old[0]), min(hi, old[1])
                    if spread.least < lo or spread.greatest > hi:
                        removed = True
                        if inner and inner[c].reaches_out_of(lo, hi):
                            outer.unpersist()
                            outer, inner = df.select(*measures), None
                        break
        return df.where(inside(bounds)), passes
    finally:
        outer.unpersist()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaning stages, over views named after the
# feed tables. Queries over clean rows start with ``CLEAN_ROWS_CTE`` and
# select from ``distinct_rows`` (stage 3) or ``clean_rows`` (stage 4).

_FEED_SELECT = (
    "SELECT meter_id, building_code, date, energy, t2m, t2m_min, t2m_max, rh2m, allsky, "
    "hdd18_3, cdd0, cdd10, holiday, wind_speed, file_name, line_no, received_at FROM {t}"
)

TS_SQL = (
    "CASE WHEN regexp_full_match(date, '(\\d{1,2})/(\\d{1,2})/(\\d{4}) (\\d{1,2}):(\\d{2})') "
    "THEN try_strptime(date, '%m/%d/%Y %H:%M') END"
)


def missing_sql(c: str) -> str:
    if c == "holiday":
        return "holiday IS NULL"
    return f"({c} IS NULL OR isnan({c}))"


def _sigma_ctes() -> str:
    parts = []
    prev = "distinct_rows"
    for i, c in enumerate(MEASURES, start=1):
        parts.append(
            f"b{i} AS (SELECT avg({c}) AS m, stddev_samp({c}) AS s FROM {prev}),\n"
            f"k{i} AS (SELECT {prev}.* FROM {prev}, b{i} WHERE b{i}.s IS NULL OR b{i}.s = 0 "
            f"OR ({c} >= b{i}.m - 3 * b{i}.s AND {c} <= b{i}.m + 3 * b{i}.s))"
        )
        prev = f"k{i}"
    return ",\n".join(parts) + f",\nclean_rows AS (SELECT * FROM {prev})"


SIGMA_CTES = _sigma_ctes()

RAW_ROWS_CTE = (
    "raw_rows AS ("
    + _FEED_SELECT.format(t="meter_readings")
    + " UNION ALL "
    + _FEED_SELECT.format(t="legacy_readings")
    + ")"
)

PARSED_ROWS_CTE = (
    "parsed_rows AS (SELECT meter_id, building_code, "
    + TS_SQL
    + " AS ts, energy, t2m, t2m_min, t2m_max, rh2m, allsky, hdd18_3, cdd0, cdd10, holiday, "
    "wind_speed, file_name, line_no, received_at FROM raw_rows)"
)

COMPLETE_ROWS_CTE = (
    "complete_rows AS (SELECT * FROM parsed_rows WHERE ts IS NOT NULL AND NOT ("
    + " OR ".join(missing_sql(c) for c in REQUIRED_VALUES)
    + "))"
)

CLEAN_ROWS_CTE = (
    "WITH "
    + RAW_ROWS_CTE
    + ",\n"
    + PARSED_ROWS_CTE
    + ",\n"
    + COMPLETE_ROWS_CTE
    + ",\ndistinct_rows AS (SELECT DISTINCT * FROM complete_rows),\n"
    + SIGMA_CTES
    + "\n"
)

CLEAN_READINGS_SQL = CLEAN_ROWS_CTE + "SELECT * FROM clean_rows"

CLEANING_STAGE_COUNTS_SQL = (
    CLEAN_ROWS_CTE
    + "SELECT stage, CAST(stage_order AS INTEGER) AS stage_order, CAST(n_rows AS BIGINT) AS n_rows FROM ("
    "SELECT 'raw' AS stage, 1 AS stage_order, (SELECT count(*) FROM raw_rows) AS n_rows "
    "UNION ALL SELECT 'complete', 2, (SELECT count(*) FROM complete_rows) "
    "UNION ALL SELECT 'distinct', 3, (SELECT count(*) FROM distinct_rows) "
    "UNION ALL SELECT 'outliers_removed', 4, (SELECT count(*) FROM clean_rows))"
)
