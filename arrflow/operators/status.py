"""Observed-mode movement tagging.

"Prior" is the previous period *present* for a key, so a gap year is skipped
and a key that stops billing simply has no further row. Labels come from ARR
alone and are put on every totals row of the same customer (and product) and
period, whatever its metric.

Single series of one customer or product are labelled row by row. Totals of all
metrics get both labels from :func:`with_observed_labels`, without a join: once
they are partitioned by customer, every step is a window whose keys include the
customer, so nothing shuffles again and the totals are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrflow.functions.labels import final_label, observed_movement
from arrflow.functions.money import TOTAL
from arrflow.operators.totals import is_arr_metric

CUSTOMER_LABEL = "cust_status_annual"
PRODUCT_LABEL_TEMP = "custprod_status_annual_temp"
FINAL_LABEL = "custprod_status_annual"


def with_previous_row(series: DataFrame, keys: list[str], order_col: str,
                      out: str = "prior_yr_value") -> DataFrame:
    """Add the value of the same key's previous row (greatest lower
    ``order_col``); NULL on a key's first row. One row per key and period."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    return series.withColumn(out, F.lag("value").over(w).cast(TOTAL))


def customer_status(prior: DataFrame) -> DataFrame:
    """Label each customer-period's ARR against its previous row."""
    return prior.withColumn(
        CUSTOMER_LABEL,
        observed_movement(F.col("value"), F.col("prior_yr_value")))


def product_status(prior: DataFrame) -> DataFrame:
    """Label each customer-product-period's ARR against its previous row,
    credit-note products first."""
    return prior.withColumn(
        PRODUCT_LABEL_TEMP,
        observed_movement(F.col("value"), F.col("prior_yr_value"),
                          F.col("product")))


def final_status_pairs(attached: DataFrame) -> DataFrame:
    """Each (customer label, customer-product label) pair met, NULL counting
    as a value, with its final label and number of rows."""
    c, k = F.col(CUSTOMER_LABEL), F.col(PRODUCT_LABEL_TEMP)
    return (attached.groupBy(CUSTOMER_LABEL, PRODUCT_LABEL_TEMP)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(CUSTOMER_LABEL, PRODUCT_LABEL_TEMP,
                    final_label(c, k).alias("final_status"), "rows"))


#: Ledger lines whose totals one task sorts and labels, on average, at most.
TASK_LINES = 2_000_000


def by_customer(totals: DataFrame, lines: int = 0) -> DataFrame:
    """The totals of each customer in one task.

    There are as many tasks as the session has shuffle partitions, and more for
    totals of very many ledger ``lines``, so that a task sorts no more the larger
    the ledger is. Left to choose, Spark would merge them until a few tasks had to
    sort most of a large table.
    """
    tasks = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return totals.repartition(max(tasks, -(-lines // TASK_LINES)), "customer")


def with_observed_labels(totals: DataFrame, period_cols: list[str] | None = None,
                         order_col: str | None = None, states: dict[str, str] | None = None) -> DataFrame:
    """Totals plus the customer and the customer-product label of each row.

    ``totals`` has ``metric, customer, product, <period_cols>`` and ``value`` and
    is partitioned by customer. ``order_col`` numbers the periods (``year`` or
    ``period_index``). ``states`` names several values of the same totals, each with
    the end of the names of its labels, to label them side by side. A row whose
    value is NULL is taken as absent.

    Per row: the customer's ARR in the period and the customer-product's ARR
    in the period are conditional window sums (NULL when the period has no
    ARR row); the prior value is the last non-NULL ARR of an earlier period,
    which is the previous period present. After aggregation one customer holds at
    most metrics x products x periods rows, so even a very large account is small.

    All windows of a key follow each other and need its rows in the same order, so
    the totals are sorted once for customers and once for their products.
    """
    order_col = order_col or ("year" if (period_cols or ["year"]) == ["year"] else "period_index")
    states, rows, labels = states or {"value": ""}, totals, []
    for keys, name, product in ((["customer"], CUSTOMER_LABEL, None),
                                (["customer", "product"], PRODUCT_LABEL_TEMP, F.col("product"))):
        period = Window.partitionBy(*keys, order_col)
        history = Window.partitionBy(*keys).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
        now = {value: f"_now_{value}" for value in states}
        rows = rows.select("*", *[F.sum(F.when(is_arr_metric(), F.col(value))).over(period).alias(now[value])
                                  for value in states])
        rows = rows.select("*", *[F.last(now[value], ignorenulls=True).over(history).alias(f"_prior_{value}")
                                  for value in states])
        found = [F.when(F.col(now[value]).isNotNull() & F.col(value).isNotNull(),
                        observed_movement(F.col(now[value]), F.col(f"_prior_{value}"), product)).alias(name + suffix)
                 for value, suffix in states.items()]
        rows = rows.select(*totals.columns, *labels, *found)
        labels += [name + suffix for suffix in states.values()]
    return rows.select(*totals.columns, *[name + suffix for suffix in states.values()
                                          for name in (CUSTOMER_LABEL, PRODUCT_LABEL_TEMP)])


def with_final_label(labelled: DataFrame, suffix: str = "") -> DataFrame:
    """The final label in place of the customer-product label."""
    names = {PRODUCT_LABEL_TEMP + suffix: final_label(F.col(CUSTOMER_LABEL + suffix), F.col(PRODUCT_LABEL_TEMP + suffix))
             .alias(FINAL_LABEL + suffix)}
    return labelled.select(*[names.get(c, F.col(c)) for c in labelled.columns])


def tag_observed(totals: DataFrame, period_cols: list[str] | None = None,
                 order_col: str | None = None, lines: int = 0) -> DataFrame:
    """Totals of so many ledger ``lines`` plus customer and final labels."""
    return with_final_label(with_observed_labels(by_customer(totals, lines), period_cols, order_col))


def restated(totals: DataFrame, states: tuple[str, str] = ("before", "after"), lines: int = 0) -> DataFrame:
    """Keys whose value or labels differ between two states of annual totals.

    ``totals`` has the key columns with a value for each of the ``states``
    (``value_before`` and ``value_after``), NULL where a state lacks the key; its
    labels are then NULL too. NULL equals NULL. ``lines`` is the size of the ledger.
    """
    suffixes = [f"_{state}" for state in states]
    rows = with_observed_labels(by_customer(totals, lines), states={f"value{suffix}": suffix for suffix in suffixes})
    for suffix in suffixes:
        rows = with_final_label(rows, suffix)
        present = F.col(f"value{suffix}").isNotNull()
        rows = rows.withColumn(FINAL_LABEL + suffix, F.when(present, F.col(FINAL_LABEL + suffix)))
    names = {"value": "value", CUSTOMER_LABEL: "cust_status", FINAL_LABEL: "custprod_status"}
    same = [F.col(c + suffixes[0]).eqNullSafe(F.col(c + suffixes[1])) for c in names]
    return rows.where(~(same[0] & same[1] & same[2])).select(
        "metric", "customer", "product", "year",
        *[F.col(c + suffix).alias(name + suffix) for c, name in names.items() for suffix in suffixes])


def status_summary(tagged: DataFrame, period_cols: list[str] | None = None
                   ) -> DataFrame:
    """Rows and exact value total per period, metric and final label."""
    period_cols = period_cols or ["year"]
    return (tagged.groupBy(*period_cols, "metric", FINAL_LABEL)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("value").cast(TOTAL).alias("value")))
