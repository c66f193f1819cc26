"""The producer's masking rule for actions that place no order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Actions the producer masks. Matched exactly, so "click product" and
# "click ad" are not masked.
DEFAULT_MASKED_ACTIONS = ("click", "save for later")
MASKED_QUANTITY = 0
MASKED_TYPE = "none"


def masked(action: Column, actions: Sequence[str] = DEFAULT_MASKED_ACTIONS) -> Column:
    """True where ``action`` is one of the masked actions (case-sensitive)."""
    if not actions:
        return F.lit(False)
    return F.coalesce(action.isin(list(actions)), F.lit(False))


def mask_columns(
    action: Column,
    quantity: Column,
    payment_type: Column,
    shipment_type: Column,
    actions: Sequence[str] = DEFAULT_MASKED_ACTIONS,
) -> tuple[Column, Column, Column]:
    """(quantity, payment_type, shipment_type) after the rule; idempotent."""
    m = masked(action, actions)
    return (
        F.when(m, F.lit(MASKED_QUANTITY)).otherwise(quantity).cast("int"),
        F.when(m, F.lit(MASKED_TYPE)).otherwise(payment_type),
        F.when(m, F.lit(MASKED_TYPE)).otherwise(shipment_type),
    )
