"""Movement labels.

Two families of rules live here:

* observed mode compares a value with the previous row present for its key
  (a gap year is skipped), exactly as the ledger's original tagging did,
  including its quirks: ``Lost`` can never fire because ``Downsell`` is
  tested first, and a first row of zero is ``N/A``;
* calendar mode compares a value with the calendar period before, where a
  missing period counts as zero, so churn and reactivation are reported.

The final label combines a customer label ``c`` with a customer-product
label ``k``; labels are compared lower-cased and NULL matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW = "New"
REACTIVATED = "Reactivated"
DEACTIVATED = "Deactivated"
LOST = "Lost"
XSELL = "xSell"
XLOSS = "xLoss"
UPSELL = "Upsell"
DOWNSELL = "Downsell"
RECURRING = "Recurring"
CREDIT_NOTES = "Credit Notes"
NOT_APPLICABLE = "N/A"

# Bridge movement steps, in chart order; Recurring is left out because its
# delta is always zero.
BRIDGE_MOVEMENTS = [NEW, REACTIVATED, XSELL, UPSELL, DOWNSELL, XLOSS,
                    DEACTIVATED, LOST, CREDIT_NOTES, NOT_APPLICABLE]


def is_credit_note_product(product: Column) -> Column:
    """Credit-note products: lower-cased, untrimmed ``credit notes``."""
    return F.lower(product) == "credit notes"


def observed_movement(value: Column, prior: Column,
                      product: Column | None = None) -> Column:
    """Label a value against the previous row's value (NULL when none).

    The first rule that holds wins; comparisons with a NULL prior are false.
    With ``product`` given, credit-note products are labelled first.
    """
    v, p = value, prior
    first = F.when
    if product is not None:
        first = F.when(is_credit_note_product(product),
                       F.lit(CREDIT_NOTES)).when
    return (first((v >= 0) & (p >= 0) & (v == p), F.lit(RECURRING))
            .when(v > p, F.lit(UPSELL))
            .when(v < p, F.lit(DOWNSELL))
            .when((v == 0) & (p > 0), F.lit(LOST))
            .when((v > 0) & p.isNull(), F.lit(NEW))
            .when((v < 0) | (p < 0), F.lit(CREDIT_NOTES))
            .otherwise(F.lit(NOT_APPLICABLE)))


def calendar_customer_movement(value: Column, prior: Column,
                               first_active: Column, last_active: Column,
                               period: Column) -> Column:
    """Customer label against the calendar period before (missing = 0).

    A return after a silent period is ``Reactivated``; a silent period that
    is followed by a later active one is ``Deactivated`` rather than ``Lost``.
    """
    v, p = value, prior
    return (F.when((v < 0) | (p < 0), F.lit(CREDIT_NOTES))
            .when((v > 0) & (p == 0),
                  F.when(first_active < period, F.lit(REACTIVATED))
                  .otherwise(F.lit(NEW)))
            .when((v == 0) & (p > 0),
                  F.when(last_active > period, F.lit(DEACTIVATED))
                  .otherwise(F.lit(LOST)))
            .when((v == 0) & (p == 0), F.lit(NOT_APPLICABLE))
            .when(v == p, F.lit(RECURRING))
            .when(v > p, F.lit(UPSELL))
            .otherwise(F.lit(DOWNSELL)))


def calendar_product_movement(value: Column, prior: Column,
                              product: Column | None = None) -> Column:
    """Customer-product label against the calendar period before. Without a
    ``product`` no name is taken for credit notes."""
    v, p = value, prior
    named = F.lit(False) if product is None else is_credit_note_product(product)
    return (F.when(named, F.lit(CREDIT_NOTES))
            .when((v < 0) | (p < 0), F.lit(CREDIT_NOTES))
            .when((v > 0) & (p == 0), F.lit(NEW))
            .when((v == 0) & (p > 0), F.lit(LOST))
            .when((v == 0) & (p == 0), F.lit(NOT_APPLICABLE))
            .when(v == p, F.lit(RECURRING))
            .when(v > p, F.lit(UPSELL))
            .otherwise(F.lit(DOWNSELL)))


def final_label(customer_label: Column, product_label: Column,
                credit_note_customers: bool = False) -> Column:
    """Combine the customer label ``c`` and customer-product label ``k``.

    Rules 1-10 always apply. ``credit_note_customers`` adds the calendar-mode
    rules: a Credit Notes customer with a New product is xSell and with a
    Lost product xLoss.
    """
    c = F.lower(customer_label)
    k = F.lower(product_label)
    existing = c.isin("recurring", "upsell", "downsell")
    label = (F.when(k == "credit notes", F.lit(CREDIT_NOTES))
             .when(c == "new", F.lit(NEW))
             .when(c == "reactivated", F.lit(REACTIVATED))
             .when(c == "deactivated", F.lit(DEACTIVATED))
             .when(c == "lost", F.lit(LOST))
             .when(existing & (k == "new"), F.lit(XSELL))
             .when(existing & (k == "lost"), F.lit(XLOSS))
             .when(k == "upsell", F.lit(UPSELL))
             .when(k == "downsell", F.lit(DOWNSELL))
             .when(k == "recurring", F.lit(RECURRING)))
    if credit_note_customers:
        label = (label.when((c == "credit notes") & (k == "new"), F.lit(XSELL))
                 .when((c == "credit notes") & (k == "lost"), F.lit(XLOSS)))
    return F.coalesce(label, F.lit(NOT_APPLICABLE))
