"""Marketplace analytics on Spark: sales, payments, fulfilment, customers and geography.

Datasets are read into a :class:`~marketlens.schema.Tables` bundle; every analysis is a
function from that bundle to a lazy DataFrame, so Catalyst plans each one as a whole.
"""

from marketlens.schema import DATASETS, SCHEMAS, Tables

__all__ = ["DATASETS", "SCHEMAS", "Tables"]
