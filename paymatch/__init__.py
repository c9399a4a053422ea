"""Card-payment reconciliation on Spark.

Reads a payment gateway's transaction log and an acquirer's settlement
reports, maps both to one transaction-type vocabulary, matches them on
retrieval reference number and type, and merges them into one keyed ledger
stored as Parquet batches.  Around that core it offers validation, quality,
settlement, fraud and streaming jobs over the same feeds.
"""

import sys

from pyspark import cloudpickle

from paymatch import feeds

# Functions that run in Python workers (pandas UDFs, mapInPandas/mapInArrow,
# stream batch handlers) are shipped with the task by value, so executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["feeds"]
