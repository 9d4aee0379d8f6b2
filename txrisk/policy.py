"""Threshold configuration for the fraud rules."""

from dataclasses import dataclass

from txrisk.functions.clock import MINUTE

# The `fraud_type` values that consumers of the alert topic depend on.
HIGH_VALUE = "HIGH_VALUE"
IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"
FRAUD_TYPES = (HIGH_VALUE, IMPOSSIBLE_TRAVEL)


@dataclass(frozen=True)
class Policy:
    """Thresholds for the high-value and impossible-travel rules.

    Attributes:
        amount_limit: Payments strictly above this amount are flagged as high-value.
        travel_minutes: Payments in two countries within this many minutes are flagged as impossible travel.
        late_minutes: Allowed lateness. Streaming travel detection ignores deliveries that arrive more than
            this many minutes after their event time.
    """

    amount_limit: float = 5000
    travel_minutes: int = 10
    late_minutes: int = 30

    def __post_init__(self) -> None:
        if self.travel_minutes <= 0 or self.late_minutes < 0:
            raise ValueError(
                "travel_minutes must be positive and late_minutes must not be negative"
            )

    @property
    def travel_span(self) -> int:
        """`travel_minutes` in microseconds."""
        return self.travel_minutes * MINUTE

    @property
    def late_span(self) -> int:
        """`late_minutes` in microseconds."""
        return self.late_minutes * MINUTE

    def reason(self, fraud_type: str) -> str:
        """Return the `fraud_reason` text for alerts of the given fraud type."""
        return {
            HIGH_VALUE: f"amount > {self.amount_limit:.15g}",
            IMPOSSIBLE_TRAVEL: f"2 countries within {self.travel_minutes} minutes",
        }[fraud_type]


DEFAULT_POLICY = Policy()
