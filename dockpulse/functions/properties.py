"""Reading key/value property lists without exploding them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def property_keys(props: Column) -> Column:
    """The list of keys of a property list, in entry order."""
    return F.transform(props, lambda entry: entry["key"])


def first_entry(props: Column, keys: Column, key: str) -> Column:
    """The first entry whose key equals ``key`` exactly, else NULL.

    ``keys`` is :func:`property_keys` of ``props``, computed once per row and
    shared by every lookup.  A NULL or empty list, or a missing key, gives NULL.
    """
    position = F.array_position(keys, F.lit(key)).cast("int")
    return F.get(props, position - 1)


def first_value(props: Column, keys: Column, key: str) -> Column:
    """The value of the first entry with ``key``; that entry's NULL wins."""
    return first_entry(props, keys, key)["value"]
