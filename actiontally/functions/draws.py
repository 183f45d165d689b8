"""Reproducible random draws as pure functions of (seed, field, row).

``rand(seed)`` depends on how rows fall into partitions, so generated data
would change with the cluster. Hashing the seed, a field name and the row's
indices with ``xxhash64`` gives the same value for a row wherever it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The letters an address is drawn from: ASCII upper and lower case.
ASCII_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def uniform_int(seed: Column, field: str, n, *ids: Column) -> Column:
    """An integer in ``[0, n)``, fixed by the seed, the field name and the ids."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(seed, F.lit(field), *ids), n_col.cast("long"))


def uniform_choice(items: Column, seed: Column, field: str, *ids: Column) -> Column:
    """One element of an array column, drawn uniformly."""
    k = uniform_int(seed, field, F.size(items), *ids)
    return F.element_at(items, (k + 1).cast("int"))


def random_letters(length: Column, seed: Column, field: str, *ids: Column) -> Column:
    """A string of ``length`` letters drawn from ASCII_LETTERS."""
    positions = F.sequence(F.lit(1), length.cast("int"))
    picked = F.transform(
        positions,
        lambda i: F.substring(
            F.lit(ASCII_LETTERS),
            (uniform_int(seed, field, len(ASCII_LETTERS), *ids, i) + 1).cast("int"),
            1,
        ),
    )
    return F.array_join(picked, "")


def seconds_after(day: Column, seconds: Column) -> Column:
    """Midnight of ``day`` plus a whole number of seconds, as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))
