"""Column-level functions: text keys and cleaning, schedule arithmetic."""
from tessera.functions.text import (
    blank_to_null,
    decimal_text,
    doi_normalize,
    flatten_whitespace,
    int_text,
    issn_items,
    issn_normalize,
    join_field,
    join_strings,
    name_key,
    null_to_sentinel,
    sentinel_to_null,
    strip_whitespace,
    tokens,
    upper_trim,
    year_prefix,
)

__all__ = [
    "blank_to_null",
    "decimal_text",
    "doi_normalize",
    "flatten_whitespace",
    "int_text",
    "issn_items",
    "issn_normalize",
    "join_field",
    "join_strings",
    "name_key",
    "null_to_sentinel",
    "sentinel_to_null",
    "strip_whitespace",
    "tokens",
    "upper_trim",
    "year_prefix",
]
