"""Rule-based labels for partners, product groups and statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from premia.functions.money import FAILED, PROCESSED, REFUNDED, UNKNOWN

# Partner type by key suffix, first match wins; anything else is a plain partner.
PARTY_TYPE_SUFFIXES = (
    ("re", "Reinsurer"),
    ("digital", "digital_partner"),
    ("land", "property_partner"),
)
DEFAULT_PARTY_TYPE = "partner"

# Product category by product group key; unlisted groups are 'others'.
PRODUCT_CATEGORIES = (
    (("dog", "cat"), "pets"),
    (("dental",), "health"),
    (("car", "vehicle"), "property"),
    (("liability", "legal"), "liability"),
)
DEFAULT_PRODUCT_CATEGORY = "others"

# Raw status spellings that count as each reporting status; anything else is unknown.
STATUS_SPELLINGS = (
    (("process", "processed"), PROCESSED),
    (("refunded",), REFUNDED),
    (("failed",), FAILED),
)


def classify_by_suffix(col: Column, rules=PARTY_TYPE_SUFFIXES, default=DEFAULT_PARTY_TYPE) -> Column:
    expr = None
    for suffix, label in rules:
        cond = col.endswith(suffix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def classify_by_lookup(col: Column, groups=PRODUCT_CATEGORIES, default=DEFAULT_PRODUCT_CATEGORY) -> Column:
    expr = None
    for members, label in groups:
        cond = col.isin(*members)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def party_type(party_key: Column) -> Column:
    return classify_by_suffix(party_key)


def product_category(product_group_key: Column) -> Column:
    return classify_by_lookup(product_group_key)


def map_status(raw_status: Column) -> Column:
    """Reporting status of a cleaned raw status; NULL and unlisted values are 'unknown'."""
    return classify_by_lookup(raw_status, STATUS_SPELLINGS, UNKNOWN)
