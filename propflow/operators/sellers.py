"""Seller identity: phones used on one account belong to one seller, transitively.

The components of the phone--account graph come from ``operators.components``; the smallest
phone of a component names the seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propflow.functions import json_values as J
from propflow.functions.text import strip_whitespace
from propflow.operators.components import connected_components
from propflow.storage import cut_lineage


def phone_account_edges(store: DataFrame) -> DataFrame:
    """Distinct ``(phone, account_id)`` pairs of documents with a string phone and an
    integer account id; phones with every White_Space removed, empty ones left out."""
    v = J.parse(F.col("payload"))
    ad = F.col("_ad")
    phone = strip_whitespace(J.typed_value(ad["phone"], T.StringType()))
    account = J.typed_value(ad["account_id"], T.LongType())
    return (store
            .withColumn("_ad", F.when(J.is_object_text(F.col("payload"), v),
                                      J.object_fields(v, "$.ad", ["phone", "account_id"])))
            .select(phone.alias("phone"), account.alias("account_id"))
            .where(F.col("phone").isNotNull() & F.col("account_id").isNotNull())
            .distinct())


def connected_phones(edges: DataFrame) -> DataFrame:
    """``phone, label``: the smallest phone of each phone's component, however long the chain
    of phones and accounts between them."""
    phone = F.struct(F.lit(0).alias("kind"), F.col("phone").alias("name"))  # phones sort first
    account = F.struct(F.lit(1).alias("kind"), F.col("account_id").cast("string").alias("name"))
    found = connected_components(edges.select(phone.alias("phone"), account.alias("account")))
    return (found.where("node.kind = 0")
            .select(F.col("node.name").alias("phone"), F.col("component.name").alias("label")))


def seller_identity_resolution(store: DataFrame) -> DataFrame:
    """Per phone: its seller key (smallest phone of its component), the component's phones
    and distinct accounts."""
    edges = cut_lineage(phone_account_edges(store), "seller-edges")
    labels = cut_lineage(connected_phones(edges), "seller-labels")
    sizes = (edges.join(labels, "phone").groupBy("label")
             .agg(F.countDistinct("phone").alias("n_phones"),
                  F.countDistinct("account_id").alias("n_accounts")))
    return (labels.join(sizes, "label")
            .select("phone", F.col("label").alias("seller_key"), "n_phones", "n_accounts"))
