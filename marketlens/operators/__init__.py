"""Reusable relational operators: weighted fan-out joins, bounded broadcasts, exact global tiles, keyed merges."""

from marketlens.operators.joins import payment_totals, translate_categories, zip_weights
from marketlens.operators.ranking import global_ntile, global_rank

__all__ = ["global_ntile", "global_rank", "payment_totals", "translate_categories", "zip_weights"]
