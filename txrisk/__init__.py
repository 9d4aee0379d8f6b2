"""Payment-risk analytics on Spark: fraud rules, landing, reconciliation and related analyses."""

from txrisk.policy import Policy

__all__ = ["Policy"]
