"""Mends messages whose only fault is a quoted key or the letter case of field names.

The message text is rewritten so that the usual decoding reads it. Only
rejected messages come here, so this is the one step outside the JVM.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from inflow.schemas import ORDER_FIELDS

_DECODER = json.JSONDecoder(strict=False)
_SPACE = re.compile(r"[ \t\r\n]*")
_DIGITS = re.compile(r"[0-9]+")
_LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def members(text: str) -> Iterator[tuple[str, str]]:
    """Name and written value of each member of the object in ``text``."""
    after_space = lambda at: _SPACE.match(text, at).end()
    at = after_space(after_space(0) + 1)
    while text[at] != "}":
        name, at = _DECODER.raw_decode(text, at)
        start = after_space(after_space(at) + 1)
        _, end = _DECODER.raw_decode(text, start)
        yield name, text[start:end]
        at = after_space(end)
        if text[at] == ",":
            at = after_space(at + 1)


def mend_message(text: str) -> str:
    """The order fields of a complete JSON object under their exact names, with a quoted key unquoted.

    A field without a member of its name takes the one member that differs
    in the case of ASCII letters; several such members leave it out.
    """
    try:
        found = list(members(text))
    except (ValueError, IndexError, RecursionError):
        return text
    fields = {}
    for field in ORDER_FIELDS:
        exact = [value for name, value in found if name == field]
        similar = exact[-1:] or [value for name, value in found if name.translate(_LOWER) == field]
        if len(similar) == 1:
            fields[field] = similar[0]
    key = fields.get("order_id", "")
    if key.startswith('"') and _DIGITS.fullmatch(digits := json.loads(key, strict=False)):
        fields["order_id"] = digits.lstrip("0") or "0"
    return "{" + ",".join(f'"{name}":{value}' for name, value in fields.items()) + "}"


@F.pandas_udf(StringType())
def mended(texts: pd.Series) -> pd.Series:
    """``mend_message`` for a column of complete JSON objects."""
    return texts.map(mend_message, na_action="ignore")
