"""Unicode normalization and character checks."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, octet_length, reflect, when

from sluicebox.functions.columns import ColumnOrName, as_column

# The C0 control characters other than tab, line feed and carriage return.
CONTROL_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"

# Spark has no Unicode normalization function, but it bundles ICU for its collations.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC, preserving case, whitespace and ligatures.

    Spark treats ``reflect`` as nondeterministic, which blocks predicate pushdown, so filter
    on partition columns before normalizing.
    """
    text = as_column(text)
    is_ascii = octet_length(text) == length(text)
    normalized = reflect(lit(_ICU_NORMALIZER), lit("compose"), text, lit(False))
    return when(~is_ascii, normalized).otherwise(text)


def has_control_characters(text: ColumnOrName) -> Column:
    """Check whether the text contains any of `CONTROL_CHARACTERS`."""
    return as_column(text).rlike(CONTROL_CHARACTERS)
