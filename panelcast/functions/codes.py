"""Text expressions over car model codes and region names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import spec
from panelcast.functions.numeric import col_of

# Model code cuts used as categorical features, as 1-based (start, length).
# The names misstate the ranges; they are kept because trained feature lists
# refer to them.
CODE_SEGMENTS = {"model_0_3": (1, 3), "model_4_8": (4, 6), "model_8_16": (10, 7)}

# Single characters used as features, name -> 1-based position.
CODE_CHARS = {"model_1": 1, "model_2": 2, "model_3": 3, "model_4": 4, "model_9": 10, "model_10": 11}


# Every character that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def trim_white(c: Column | str) -> Column:
    """Text without surrounding white space of any kind."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def normalise_code(c: Column | str) -> Column:
    """Model code trimmed of surrounding white space and lower-cased."""
    return F.lower(trim_white(c))


def is_model_code(c: Column | str, pattern: str = spec.MODEL_CODE_PATTERN) -> Column:
    """True for a well-formed (already normalised) model code; NULL-safe false."""
    c = col_of(c)
    return F.coalesce(c.rlike(pattern), F.lit(False))


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


ASCII_ONLY = "^[\\x00-\\x7F]*$"


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of a text column, computed in Arrow batches.

    Spark has no built-in Unicode normaliser. Prefer ``nfc_lookup`` when the
    column has few distinct non-ASCII values.
    """
    return _nfc(col_of(c))


def nfc_lookup(c: Column | str, spellings) -> Column:
    """NFC through a fixed lookup of non-ASCII spellings; ASCII text is already NFC."""
    c = col_of(c)
    mapping = {s: unicodedata.normalize("NFC", s) for s in spellings if s is not None}
    changed = {k: v for k, v in mapping.items() if k != v}
    if not changed:
        return c
    pairs = []
    for k, v in sorted(changed.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def code_segments(c: Column | str = "model", segments: dict = CODE_SEGMENTS) -> list[Column]:
    """Substrings of the code, one aliased column per segment."""
    c = col_of(c)
    return [F.substring(c, start, length).alias(name) for name, (start, length) in segments.items()]


def code_chars(c: Column | str = "model", positions: dict = CODE_CHARS) -> list[Column]:
    """Single characters of the code, one aliased column per position."""
    c = col_of(c)
    return [F.substring(c, pos, 1).alias(name) for name, pos in positions.items()]


def membership_flag(c: Column | str, values) -> Column:
    """1 when the trimmed, lower-cased value is in ``values`` (also normalised), else 0."""
    wanted = sorted({str(v).strip().lower() for v in values})
    if not wanted:
        return F.lit(0).cast("int")
    return F.coalesce(normalise_code(c).isin(wanted).cast("int"), F.lit(0))
