"""Column expressions: built-in Spark functions composed, JVM-side."""

from tierlake.functions.text import (
    fold_accents,
    location_key,
    name_key,
    nfc,
    replace_runs,
    slug,
    strip_white,
    trim_spaces,
    type_key,
    unicode_lower,
)
from tierlake.functions.json import field_text, is_json, json_kind
from tierlake.functions.geo import haversine_km, valid_coordinates

__all__ = [
    "field_text",
    "fold_accents",
    "haversine_km",
    "is_json",
    "json_kind",
    "location_key",
    "name_key",
    "nfc",
    "replace_runs",
    "slug",
    "strip_white",
    "trim_spaces",
    "type_key",
    "unicode_lower",
    "valid_coordinates",
]
