"""Column helpers: JSON parsing, epoch conversion, labels and search."""

from ludex.functions.columns import (
    COVER_PLACEHOLDER_URL,
    COVER_SCHEMA,
    COVER_URL_PREFIX,
    conditional_value,
    cover_url,
    default_if_null,
    epoch_to_date,
    epoch_to_timestamp_ntz,
    epoch_to_year,
    is_blank,
    literal_title_match,
    load_key,
    load_timestamp,
    lower_each,
    parse_id_array,
    parse_json_struct,
    rating_label,
    regex_title_match,
    release_label,
    split_first,
    try_parse_id_array,
    update_label,
)

__all__ = [
    "COVER_PLACEHOLDER_URL", "COVER_SCHEMA", "COVER_URL_PREFIX",
    "conditional_value", "cover_url", "default_if_null", "epoch_to_date",
    "epoch_to_timestamp_ntz", "epoch_to_year", "is_blank",
    "literal_title_match", "load_key", "load_timestamp", "lower_each", "parse_id_array",
    "parse_json_struct", "rating_label", "regex_title_match", "release_label",
    "split_first", "try_parse_id_array", "update_label",
]
