"""Column expressions for UTF-8 decoding and name normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, pandas_udf, trim, try_validate_utf8


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def normalise_name(name: Column) -> Column:
    """Trim, lowercase and normalise a name to Unicode NFC. Return null if it is empty after trimming."""

    # Spark has no built-in for Unicode normalisation.
    @pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.str.lower().str.normalize("NFC")

    return to_lowercase_nfc(nullif(trim(name), lit("")))
