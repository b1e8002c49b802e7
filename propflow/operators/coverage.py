"""Which stages of the project hold a listing, to find where listings get lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propflow.functions import json_values as J


def id_from_text(text: Column) -> Column:
    """Text of ASCII digits as a 64-bit id; NULL for other text and for numbers out of range."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def envelope_id(text: Column) -> Column:
    """The id of a JSON envelope, given there as an integer or as digits."""
    given = J.node(J.parse(text), "$.id")
    return F.coalesce(J.typed_value(given, T.LongType()), id_from_text(J.typed_value(given, T.StringType())))


def stage_coverage(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per ``list_id`` that any stage holds, with a flag ``in_<stage>`` for each.

    Every stage is a table of ``list_id``; null ids are left out. Ids are reduced to one row per
    partition before they are shuffled, so repeats in a stage cost little."""
    held = [ids.where("list_id IS NOT NULL").select(
        "list_id", *(F.lit(name == other).alias(f"in_{other}") for other in stages)) for name, ids in stages.items()]
    return reduce(DataFrame.union, held).groupBy("list_id").agg(
        *(F.bool_or(f"in_{name}").alias(f"in_{name}") for name in stages))
