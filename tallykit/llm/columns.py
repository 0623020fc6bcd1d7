"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def white_split_words(text: Column) -> Column:
    """Words between ASCII white space; an empty array for null, empty or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")
    )


def span_list(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end,...`` ordered by start, then by the kind's place in ``kinds``.

    ``spans`` is an array of structs (start, end, kind).
    """
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.array_position(order, s["kind"]).alias("place"),
            s["end"].alias("end"),
            s["kind"].alias("kind"),
        ),
    )
    return F.array_join(
        F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
