r"""Column expressions that render turns with a ChatML template and parse them back losslessly.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Text is escaped by inserting a backslash wherever ``<`` is followed
by zero or more backslashes and ``|``. This neutralizes special tokens and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def turn_header(role: Column) -> Column:
    """Build the header that precedes a turn's text. The role is percent-encoded; typical role names are unchanged."""
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(turn_header(role), escape(text), F.lit(TURN_END))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of structs with each turn's ``role`` and unescaped ``text``."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            F.url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )
