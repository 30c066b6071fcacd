"""How far the inputs that clients send for scoring have moved from the rows behind the models.

The feature values of each calendar month are cut into tenths, and the shares of both sides in each
class are compared (the population stability index). The cut points are exact: values are numbered
in order over balanced ranges, so a month never has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.operators.sequence import numbered
from loadcast.plans.features import FEATURE_ROWS_CTE
from loadcast.schema import MODEL_INPUTS

LEAST_SHARE = 0.0001
_INPUT = ["month", "input_name"]


def _by_input(rows: DataFrame, keys: list[str | Column]) -> DataFrame:
    """One row per input of each row, with its ``value`` as a double; NaN becomes NULL."""
    values = [F.struct(F.lit(c).alias("input_name"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value")) for c in MODEL_INPUTS]
    # Adding 0 turns a negative zero into zero.
    return rows.select(*keys, F.explode(F.array(*values)).alias("v")).select("*", "v.input_name", (F.col("v.value") + 0.0).alias("value")).drop("v")


def tenths(values: DataFrame) -> DataFrame:
    """Per month and input: ``cuts``, the distinct values at which each tenth of ``values`` is reached, in order."""
    placed = numbered(values.select(*_INPUT, "value"), [*_INPUT, "value"], "_number")
    groups = values.groupBy(*_INPUT).agg(F.count(F.lit(1)).alias("_n"))
    first = placed.groupBy(*_INPUT).agg(F.min("_number").alias("_first"))
    # Tenths reached before and with a row; the last one needs no cut.
    before = F.expr("(10 * (_number - _first)) div _n")
    after = F.least(F.expr("(10 * (_number - _first + 1)) div _n"), F.lit(9))
    cuts = placed.join(groups.join(first, _INPUT), _INPUT).where(after > before)
    return cuts.groupBy(*_INPUT).agg(F.array_sort(F.collect_set("value")).alias("cuts"))


def _class_counts() -> Column:
    """Rows per class, where a value's class is the number of cut points below it."""
    below = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    return F.array(*[F.count_if(F.col("value").isNotNull() & (below == i)) for i in range(10)])


def scoring_input_drift(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Per month of the requests and input: requests, missing values and drift from the features of that calendar month."""
    known = _by_input(features, ["month"]).where(F.col("value").isNotNull())
    cuts = tenths(known).checkpoint()
    expected = known.join(cuts, _INPUT).groupBy(*_INPUT).agg(_class_counts().alias("_known"), F.count("value").alias("_n_known"))

    sent = _by_input(requests, [F.year("requested_at").alias("year"), F.month("requested_at").alias("month")])
    sent = sent.join(cuts, _INPUT, "left").groupBy("year", *_INPUT).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count("value").alias("_n_sent"), _class_counts().alias("_sent")
    )

    def apart(sent_rows: Column, known_rows: Column) -> Column:
        p = F.greatest(sent_rows / F.col("_n_sent"), F.lit(LEAST_SHARE))
        q = F.greatest(known_rows / F.col("_n_known"), F.lit(LEAST_SHARE))
        return (p - q) * F.ln(p / q)

    drift = F.aggregate(F.zip_with("_sent", "_known", apart), F.lit(0.0), lambda total, x: total + x)
    return sent.join(expected, _INPUT, "left").select(
        "year", *_INPUT, "n_requests", (F.col("n_requests") - F.col("_n_sent")).alias("n_missing"),
        F.when((F.col("_n_sent") > 0) & (F.col("_n_known") > 0), drift).alias("drift"),
    )


# Reference SQL (DuckDB).


def _inputs_sql(table: str, keys: str) -> str:
    # Compared as text, since DuckDB drops isnan() where a file's statistics show no NaN.
    return " UNION ALL ".join(
        f"SELECT {keys}, '{c}' AS input_name, CAST({c} AS DOUBLE) AS value, "
        f"coalesce(CAST({c} AS VARCHAR), 'nan') = 'nan' AS missing FROM {table}"
        for c in MODEL_INPUTS
    )


SCORING_INPUT_DRIFT_SQL = FEATURE_ROWS_CTE + (
    f", known AS (SELECT * FROM ({_inputs_sql('feature_rows', 'month')}) WHERE NOT missing),\n"
    "reached AS (SELECT month, input_name, value, sum(count(*)) OVER (PARTITION BY month, input_name ORDER BY value) AS upto, "
    "sum(count(*)) OVER (PARTITION BY month, input_name) AS n FROM known GROUP BY month, input_name, value),\n"
    "cuts AS (SELECT DISTINCT month, input_name, cut FROM (SELECT month, input_name, k, min(value) AS cut "
    "FROM reached, range(1, 10) t(k) WHERE 10 * upto >= k * n GROUP BY ALL)),\n"
    "sent AS (" + _inputs_sql("scoring_requests", "request_id AS id, year(requested_at) AS year, month(requested_at) AS month") + "),\n"
    "classes AS (SELECT month, input_name, cut, row_number() OVER (PARTITION BY month, input_name ORDER BY cut) AS class FROM cuts),\n"
    "all_classes AS (SELECT month, input_name, class FROM classes UNION ALL SELECT DISTINCT month, input_name, 0 FROM classes),\n"
    "known_values AS (SELECT month, input_name, value, count(*) AS n FROM known GROUP BY ALL),\n"
    "known_in AS (SELECT month, input_name, class, sum(n) AS n FROM (SELECT v.month, v.input_name, v.value, any_value(v.n) AS n, "
    "count(c.cut) AS class FROM known_values v LEFT JOIN cuts c ON c.month = v.month AND c.input_name = v.input_name AND c.cut < v.value "
    "GROUP BY ALL) GROUP BY ALL),\n"
    "sent_in AS (SELECT year, month, input_name, class, count(*) AS n FROM (SELECT v.id, v.year, v.month, v.input_name, count(c.cut) AS class "
    "FROM sent v LEFT JOIN cuts c ON c.month = v.month AND c.input_name = v.input_name AND c.cut < v.value "
    "WHERE NOT v.missing GROUP BY ALL) GROUP BY ALL),\n"
    "months AS (SELECT year, month, input_name, count(*) AS n_requests, count_if(missing) AS n_missing FROM sent GROUP BY ALL),\n"
    "shares AS (SELECT m.year, m.month, m.input_name, greatest(coalesce(s.n, 0) / (m.n_requests - m.n_missing), 0.0001) AS p, "
    "greatest(coalesce(k.n, 0) / sum(k.n) OVER (PARTITION BY m.year, m.month, m.input_name), 0.0001) AS q "
    "FROM months m JOIN all_classes a USING (month, input_name) LEFT JOIN known_in k USING (month, input_name, class) "
    "LEFT JOIN sent_in s ON s.year = m.year AND s.month = m.month AND s.input_name = m.input_name AND s.class = a.class "
    "WHERE m.n_requests > m.n_missing)\n"
    "SELECT CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month, m.input_name, n_requests, n_missing, drift FROM months m "
    "LEFT JOIN (SELECT year, month, input_name, sum((p - q) * ln(p / q)) AS drift FROM shares GROUP BY ALL) d "
    "ON d.year = m.year AND d.month = m.month AND d.input_name = m.input_name"
)
