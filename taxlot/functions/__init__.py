"""Column-level functions: all built-in Spark expressions, evaluated in the JVM."""

from taxlot.functions.landuse import (
    MAJOR_RULES,
    MINOR_RULES,
    classify_major,
    classify_minor,
    classify_ranges,
    is_productive,
    recode_category,
    use_code_value,
)
from taxlot.functions.money import (
    AMOUNT_PATTERN,
    implied_decimal,
    is_amount_text,
    outside_tolerance,
    page_amount,
    page_failure,
    safe_ratio,
    verified_flag,
)
from taxlot.functions.text import (
    ascii_int,
    code_prefix,
    composite_key,
    ledger_parcel_key,
    normalize_name,
    pad_if_numeric,
    trimmed,
    zero_pad,
)

__all__ = [
    "MAJOR_RULES",
    "MINOR_RULES",
    "AMOUNT_PATTERN",
    "ascii_int",
    "classify_major",
    "classify_minor",
    "classify_ranges",
    "code_prefix",
    "composite_key",
    "implied_decimal",
    "is_amount_text",
    "is_productive",
    "ledger_parcel_key",
    "normalize_name",
    "outside_tolerance",
    "pad_if_numeric",
    "page_amount",
    "page_failure",
    "recode_category",
    "safe_ratio",
    "trimmed",
    "use_code_value",
    "verified_flag",
    "zero_pad",
]
