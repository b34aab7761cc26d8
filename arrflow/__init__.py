"""arrflow: revenue-movement analytics on Spark.

From a long-format ledger of monthly revenue and volume per customer and
product, arrflow derives annual recurring revenue (ARR), totals it by month,
quarter or year, labels each movement (new, cross-sell, upsell, downsell,
churn, reactivation, credit note), builds ARR bridges that reconcile opening
to closing balances, and splits revenue change into price, volume and mix
effects.

Every operator is a pure ``DataFrame -> DataFrame`` transform made of built-in
Spark expressions, so Catalyst can prune, push down and fuse it.
"""

from arrflow.functions.periods import Grain

__all__ = ["Grain"]
