"""Column expressions used throughout the catalog jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COVER_SCHEMA = "id BIGINT, image_id STRING, url STRING"

# Cover links of the dashboard: the image host prefix, the file suffix and the
# placeholder shown for games without a cover image.
COVER_URL_PREFIX = "https://images.igdb.com/igdb/image/upload/t_cover_big/"
COVER_URL_SUFFIX = ".jpg"
COVER_PLACEHOLDER_URL = (
    "https://www.igdb.com/assets/no_cover_show-"
    "ef1e36c00e101c2fb23d15bb80edd9667bbf604a12fc0267a66033afea320c65.png"
)

# Display formats of the game cards and the headline figures.
UPDATE_LABEL_FORMAT = "yyyy-MM-dd HH:mm 'UTC'"
RELEASE_LABEL_FORMAT = "MMM dd, yyyy"

_SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_key(c: str | Column) -> Column:
    """Numeric order key of a load id ``<epoch seconds>.<fraction>``.

    ``'1772424005.10'`` and ``'1772424005.1'`` get the same key; text that is
    not a number gets NULL.
    """
    return _col(c).try_cast("decimal(38,18)")


def parse_json_struct(c: str | Column, schema: str = COVER_SCHEMA) -> Column:
    """JSON object text to a struct: extra keys ignored, missing keys NULL,
    NULL stays NULL, malformed text gives a struct of NULL fields."""
    return F.from_json(_col(c), schema)


def parse_id_array(c: str | Column) -> Column:
    """JSON array text to an array of 64-bit ids.

    Elements are parsed as text and then cast; an element that is not an
    integer fails the query (whatever the session's ANSI setting) instead of
    silently nulling the whole array.  NULL or malformed text gives NULL.
    """
    def element(x: Column) -> Column:
        as_id = x.try_cast("bigint")
        return F.when(x.isNotNull() & as_id.isNull(),
                      F.raise_error(F.concat(F.lit("list element is not a 64-bit id: "), x))
                      .cast("bigint")).otherwise(as_id)
    return F.transform(F.from_json(_col(c), "array<string>"), element)


def try_parse_id_array(c: str | Column) -> Column:
    """Like parse_id_array, but elements that are not integers become NULL."""
    return F.transform(F.from_json(_col(c), "array<string>"),
                       lambda x: x.try_cast("bigint"))


def epoch_to_date(c: str | Column) -> Column:
    """Epoch seconds to the UTC calendar date, whatever the session zone."""
    return F.date_from_unix_date(F.floor(_col(c) / _SECONDS_PER_DAY).cast("int"))


def epoch_to_timestamp_ntz(c: str | Column) -> Column:
    """Epoch seconds to a zone-less datetime holding UTC wall-clock time."""
    return F.timestamp_add("SECOND", _col(c),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_to_year(c: str | Column) -> Column:
    """UTC calendar year of epoch seconds (negative epochs fall before 1970)."""
    return F.year(epoch_to_date(c))


def split_first(c: str | Column, delimiter: str = ".") -> Column:
    """Text before the first literal delimiter (the whole text if absent)."""
    return F.substring_index(_col(c), delimiter, 1)


def load_timestamp(c: str | Column = "_dlt_load_id") -> Column:
    """UTC time of a load id's integer part; NULL when it is not an integer."""
    return epoch_to_timestamp_ntz(split_first(c).try_cast("bigint"))


def cover_url(image_id: str | Column, prefix: str = COVER_URL_PREFIX,
              placeholder: str = COVER_PLACEHOLDER_URL,
              suffix: str = COVER_URL_SUFFIX) -> Column:
    """prefix + image id + suffix, or the placeholder when the id is NULL."""
    return F.coalesce(F.concat(F.lit(prefix), _col(image_id), F.lit(suffix)),
                      F.lit(placeholder))


def default_if_null(c: str | Column, default) -> Column:
    return F.coalesce(_col(c), F.lit(default))


def conditional_value(cond: Column, value: str | Column) -> Column:
    """The value where the condition holds, else NULL."""
    return F.when(cond, _col(value))


def lower_each(c: str | Column) -> Column:
    """Text lower-cased character by character.

    ``lower`` alone writes a capital sigma at the end of a word in another way
    than inside it, so a part of a text may not be found in the whole.
    """
    return F.lower(F.translate(_col(c), "\u03a3", "\u03c3"))


def regex_title_match(name: str | Column, term: str) -> Column:
    """Lower-cased name contains a match of the lower-cased term as a regex.

    An empty term matches every non-NULL name; a NULL name never matches.
    """
    return F.lower(_col(name)).rlike(term.lower())


def literal_title_match(name: str | Column, term: str) -> Column:
    """Lower-cased name contains the lower-cased term as plain text."""
    return F.contains(lower_each(name), lower_each(F.lit(term)))


def update_label(c: str | Column) -> Column:
    """'2026-03-03 04:00 UTC' style label of a UTC datetime."""
    return F.date_format(_col(c), UPDATE_LABEL_FORMAT)


def release_label(c: str | Column) -> Column:
    """'Mar 05, 2025' style label of a date."""
    return F.date_format(_col(c), RELEASE_LABEL_FORMAT)


def rating_label(c: str | Column) -> Column:
    """A rating with exactly one decimal and no grouping separator.

    Rounds the exact binary value half-to-even (80.25 gives 80.2, 0.05 gives
    0.1 because 0.05 is stored slightly above).
    """
    return F.call_function("format_number", _col(c), F.lit("0.0"))


def is_blank(c: str | Column) -> Column:
    """Text that is empty or only (Unicode) white space (NULL stays NULL)."""
    return F.regexp_like(_col(c), F.lit(r"(?U)^\s*$"))
