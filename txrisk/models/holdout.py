"""Time-based holdout of the latest days, for evaluating models on unseen data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from txrisk.functions.clock import DAY


def latest_days_range(history: DataFrame, days: int = 7) -> tuple[int, int]:
    """Return `[start, end)` in epoch microseconds for the last `days` UTC dates, ending on the latest arrival date."""
    latest_arrival = history.agg(unix_micros(F.max("arrived_at"))).first()[0] or 0
    end = (latest_arrival // DAY + 1) * DAY
    return end - days * DAY, end
