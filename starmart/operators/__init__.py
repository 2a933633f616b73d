"""General DataFrame operators used by the warehouse jobs."""

from starmart.operators.checks import key_summary, key_violations
from starmart.operators.dedup import one_row_per_key
from starmart.operators.keys import dense_key, with_sale_ids
from starmart.operators.topk import desc_nulls_last_order, top_k, top_k_per_group

__all__ = [
    "dense_key",
    "desc_nulls_last_order",
    "key_summary",
    "key_violations",
    "one_row_per_key",
    "top_k",
    "top_k_per_group",
    "with_sale_ids",
]
