"""Order statuses and the transitions of the order status machine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The statuses in which the seller has been paid: a completed sale.
COMPLETED = ("FINALIZED", "RETURN_REJECTED")
# Closed statuses; every other status, the cart status SELECTED included, is open.
CLOSED = ("FINALIZED", "RETURN_FINALIZED", "REJECTED", "RETURN_REJECTED")
CART = "SELECTED"

# action -> (from status, to status, who may act: the line's "buyer" or the product's "seller")
TRANSITIONS: dict[str, tuple[str, str, str]] = {
    "ship": ("ORDERED", "SHIPPED", "seller"),
    "reject": ("ORDERED", "REJECTED", "seller"),
    "cancel": ("ORDERED", "REJECTED", "buyer"),
    "finalize": ("SHIPPED", "FINALIZED", "buyer"),
    "return": ("SHIPPED", "RETURNED", "buyer"),
    "accept_return": ("RETURNED", "RETURN_FINALIZED", "seller"),
    "reject_return": ("RETURNED", "RETURN_REJECTED", "seller"),
}

# Statuses reached by a transition that moves money: who receives the line's cost.
REFUND_TO_BUYER = ("REJECTED", "RETURN_FINALIZED")
PAYOUT_TO_SELLER = ("FINALIZED", "RETURN_REJECTED")


def is_completed(status: Column | str = "order_status") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return status.isin(*COMPLETED)


def is_open(status: Column | str = "order_status") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return ~status.isin(*CLOSED)
