"""Column functions for names and free text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column


def has_content(line: ColumnOrName) -> Column:
    """Check whether a line contains a non-whitespace character."""
    return as_column(line).rlike(r"\S")


def match_key(name: ColumnOrName) -> Column:
    """Normalize a name for matching: trim, collapse spaces, lowercase and apply Unicode NFC.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct names
    rather than to every row.
    """

    @F.pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.str.lower().str.normalize("NFC")

    return to_lowercase_nfc(F.regexp_replace(F.trim(name), " {2,}", " "))


def extract_words(name: ColumnOrName) -> Column:
    """Tokenize a name into lowercase words (runs of letters), preserving their order."""
    return F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}]+"), 0)
