"""Donors that registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import trimmed
from .graph import components, stored

EDITS = 2
PHONE_DIGITS = 7


def contact_key(contact: Column) -> Column:
    """What two spellings of one contact have in common: the address of an e-mail in lower case,
    the last digits of a telephone number; NULL for anything shorter."""
    digits = F.regexp_replace(contact, "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    return F.when(F.contains(contact, F.lit("@")), F.lower(trimmed(contact))).otherwise(phone)


def _pieces(name: Column, length: Column, shift: Column) -> Column:
    """Where a name of ``length`` characters has its :data:`EDITS` + 1 pieces, what ``name`` has
    there, ``shift`` characters further on."""

    def piece(i: Column) -> Column:
        start, end = F.floor(i * length / (EDITS + 1)), F.floor((i + 1) * length / (EDITS + 1))
        part = F.substring(name, (start + shift + 1).cast("int"), (end - start).cast("int"))
        return F.struct(i.alias("piece"), F.when(start + shift >= 0, part).alias("part"))

    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(EDITS)), piece)).alias("p")


def _similar_names(names: DataFrame) -> DataFrame:
    """``a, b``: the ids of names with one contact that are few edits apart.

    ``names`` has ``contact, name, id``. With at most two edits, one of three pieces of a name
    is also in the other, no more than two places away. So names are compared only where they
    share a piece, instead of with all others of their contact.
    """
    length = F.length("name")
    piece = ["contact", "length", "p.piece", "p.part"]
    indexed = names.select("contact", F.col("name").alias("one"), F.col("id").alias("a"), length.alias("length"))
    indexed = indexed.select("*", _pieces(F.col("one"), F.col("length"), F.lit(0))).select("one", "a", *piece)
    lengths = F.explode(F.sequence(F.greatest(F.lit(0), length - EDITS), length + EDITS)).alias("length")
    probes = names.select("contact", F.col("name").alias("other"), F.col("id").alias("b"), lengths)
    probes = probes.withColumn("shift", F.explode(F.sequence(F.lit(-EDITS), F.lit(EDITS))))
    probes = probes.select("*", _pieces(F.col("other"), F.col("length"), F.col("shift"))).select("other", "b", *piece)
    pairs = indexed.join(probes.distinct(), ["contact", "length", "piece", "part"]).where("one < other")
    return pairs.where(F.levenshtein("one", "other", EDITS) >= 0).select("a", "b").distinct()


def same_donors(providers: DataFrame) -> DataFrame:
    """``provider_id, donor_id``: every provider id with the smallest one of the same donor.

    Two registrations are of one donor if they share an id, or if their contacts match whatever
    their format and their names are at most two letters apart, or if others link them. Rows
    without an id are left out. Equal registrations are compared once.
    """
    rows = providers.where("provider_id is not null").select(
        "provider_id", contact_key(F.col("contact")).alias("contact"), F.lower(trimmed(F.col("name"))).alias("name")
    )
    known = rows.where("contact is not null and name is not null")
    names = stored(known.groupBy("contact", "name").agg(F.min("provider_id").alias("id")), "donor-names")
    same = known.join(names, ["contact", "name"]).select(F.col("provider_id").alias("a"), F.col("id").alias("b"))
    donors = components(same.unionByName(_similar_names(names)), "donors")
    found = rows.select("provider_id").distinct().join(donors, F.col("provider_id") == F.col("node"), "left")
    return found.select("provider_id", F.coalesce("component", "provider_id").alias("donor_id"))
