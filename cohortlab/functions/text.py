"""Text cleaning and pattern extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space around values: ``trim`` alone only removes spaces, and exports pad with tabs too.
# Given these characters, it takes a small part of the time of a pattern.
_EDGE_SPACE = " \t\n\v\f\r"


def strip(col: Column | str) -> Column:
    """Remove surrounding white space; null stays null."""
    return F.trim(_c(col), F.lit(_EDGE_SPACE))


def strip_to_null(col: Column | str) -> Column:
    """Remove surrounding white space and turn an empty result into null."""
    s = strip(col)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def single_match(col: Column | str, pattern: str, group: int = 1) -> Column:
    """The captured group when ``pattern`` occurs exactly once in the text, else null."""
    found = F.regexp_extract_all(_c(col), F.lit(pattern), group)
    return F.when(F.size(found) == 1, found[0])


def local_part(col: Column | str) -> Column:
    """The part of an address before the first '@', lower-cased."""
    return F.lower(F.substring_index(_c(col), "@", 1))


def unescape(col: Column | str) -> Column:
    """XML text with its five named entities and its numeric references decoded."""
    parts = F.split(_c(col), "&")
    named = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}

    def decoded(part: Column) -> Column:
        name = F.substring_index(part, ";", 1)
        digits = F.when(name.rlike("^#x[0-9A-Fa-f]{1,6}$"), F.substring(name, 3, 6)) \
            .when(name.rlike("^#[0-9]{1,7}$"), F.conv(F.substring(name, 2, 7), 10, 16))
        text = F.decode(F.unhex(F.lpad(digits, 8, "0")), "UTF-32")
        for entity, char in named.items():
            text = F.when(name == entity, F.lit(char)).otherwise(text)
        rest = F.substring(part, F.length(name) + 2, F.length(part))
        return F.when(part.contains(";") & text.isNotNull(), F.concat(text, rest)).otherwise(F.concat(F.lit("&"), part))

    joined = F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), parts[0], lambda done, part: F.concat(done, decoded(part)))
    return F.when(_c(col).contains("&"), joined).otherwise(_c(col))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
