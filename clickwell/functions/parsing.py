"""Parsing and typing of raw text: event payloads, ids and epoch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of a shopper event payload.  Ids are read as text and typed by
# ``strict_int`` so that `7` and `"7"` are both accepted; the timestamp must
# be a JSON integer (a quoted or fractional timestamp reads as NULL).
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("visitorid", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("itemid", T.StringType()),
    T.StructField("transactionid", T.StringType()),
])

# Optional white space, optional sign, decimal digits, optional white space.
_INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """Text to a 32-bit integer, or NULL.

    Accepts optional surrounding white space, an optional sign and decimal
    digits within the 32-bit range.  Anything else -- `12.0`, `abc`, the empty
    string, `3000000000` -- gives NULL instead of failing the query.
    """
    # one regular-expression pass: the captured digits, or '' when the text
    # does not have the allowed shape
    return F.nullif(F.regexp_extract(_col(c), _INT_TEXT, 1), F.lit("")).try_cast("int")


def decode_payload(c: Column | str) -> Column:
    """Record body bytes as UTF-8 text (an empty body gives the empty string)."""
    return _col(c).cast("string")


_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def payload_elements(c: Column | str) -> Column:
    """The text read as the only elements of an array.

    A second object or anything else behind the first makes two elements or
    none, so the text is one JSON object only if the array has one element.
    """
    return F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA), _JSON_OPTIONS)


def wrapped_payload_elements(c: Column | str) -> Column:
    """The same for a text that is itself an array of payloads: an array in an array."""
    return F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), T.ArrayType(T.ArrayType(PAYLOAD_SCHEMA)), _JSON_OPTIONS)


def only_element(elements: Column | str) -> Column:
    """The element of an array of one, else NULL."""
    elements = _col(elements)
    return F.when(F.size(elements) == 1, F.get(elements, F.lit(0)))


def is_json_object(c: Column | str) -> Column:
    """True when the text is one JSON object, false otherwise (never NULL)."""
    return F.coalesce(F.json_object_keys(_col(c)).isNotNull() & parse_payload(c).isNotNull(), F.lit(False))


def parse_payload(c: Column | str) -> Column:
    """JSON text to a struct of payload fields; all are NULL when the text is
    not one JSON object.

    Jobs over many records put ``payload_elements`` in a column of its own and
    read ``only_element`` of it, which Spark compiles.
    """
    # the lambda names the parsed array, which is then parsed once
    return F.get(F.transform(F.array(payload_elements(c)), only_element), F.lit(0))


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, exactly (no pass through a double);
    NULL when the time is out of range."""
    return F.timestamp_micros(F.try_multiply(_col(c).cast("long"), F.lit(1000).cast("long")))
