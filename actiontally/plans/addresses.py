"""Addresses that look like misspellings of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiontally.plans.inputs import lines

# What an address is to a shortened form: it has one other character in the gap, is the form itself, or has one more.
OTHER, SAME, LONGER = 0, 1, 2


def near_forms(addresses: DataFrame) -> DataFrame:
    """Each row of ``addresses(email)`` once per form that an address one character away shares with it.

    Leaving out the character at one place gives equal texts for addresses
    that differ there only, and gives the shorter of two addresses of which
    one has a character more. ``place`` is 0 where it does not matter. Forms
    are kept as hashes of 96 bits, so that long addresses take no more room.
    """

    def form(role: int, place, text):
        return F.struct(F.lit(role).alias("role"), place.cast("int").alias("place"), F.xxhash64(text).alias("a"), F.hash(text).alias("b"))

    email = F.col("email")
    places = F.when(F.length(email) > 0, F.sequence(F.lit(1), F.length(email))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.struct(i.alias("i"), F.concat(F.substring(email, F.lit(1), i - 1), F.substring(email, i + 1, F.length(email))).alias("text")))
    forms = F.concat(
        F.array(form(SAME, F.lit(0), email)),
        F.transform(shorter, lambda s: form(OTHER, s["i"], s["text"])),
        F.transform(shorter, lambda s: form(LONGER, F.lit(0), s["text"])),
    )
    return addresses.select("*", F.explode(forms).alias("form")).select(*addresses.columns, "form.*")


def probable_address_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with a more used one a single character away, and the most used of those.

    Addresses meet in the forms that they share instead of being compared with
    each other. Those of one form differ in one character, so a group has no
    more members than there are characters, and each member takes only the
    group's most used address.
    """
    used = lines(spark, tables_dir, columns=("email",)).where("email is not null").groupBy("email").agg(F.count(F.lit(1)).alias("lines"))
    group = Window.partitionBy("place", "a", "b")
    # Most lines first, then the first address in code point order.
    rank = F.struct((-F.col("lines")).alias("order"), F.col("email").alias("email"))
    most_used = {role: F.min(F.when(F.col("role") == role, rank)).over(group) for role in (OTHER, SAME, LONGER)}
    near = F.when(F.col("role") == OTHER, most_used[OTHER]).when(F.col("role") == SAME, most_used[LONGER]).otherwise(most_used[SAME])
    found = near_forms(used).withColumn("near", near).where(-F.col("near.order") > F.col("lines"))
    return found.groupBy("email", "lines").agg(F.min("near").alias("near")).select(
        "email", "lines", F.col("near.email").alias("likely_email"), (-F.col("near.order")).alias("likely_lines")
    )
