"""Comparing incoming rows with stored ones by key. A null key matches nothing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import any_of

_MAX_PREFIX_LENGTH = 24
_USUAL_RANGES, _MOST_RANGES = 32, 1024


def new_members(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The incoming rows whose key is not stored."""
    return incoming.join(stored, list(keys), "left_anti").select(*incoming.columns)


def matched_members(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """``(*keys, stored, incoming)``: both sides' attributes as structs, for keys on both sides."""
    old = stored.select(*keys, F.struct(*attributes).alias("stored"))
    new = incoming.select(*keys, F.struct(*attributes).alias("incoming"))
    return old.join(new, list(keys))


def changed_members(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """The matched members that differ. Within a struct, null equals null and nothing else."""
    return matched_members(stored, incoming, keys, attributes).where(
        "stored != incoming"
    )


def prune_by_key_ranges(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """The stored rows that could match: those in a few ranges that cover all incoming keys.

    Parquet statistics then skip the other files and pages, so a load reads the part of a table
    that it concerns. Keys are grouped by the longest prefix that leaves few groups, and each group
    gives a range. A late or junk key thus gets a range of its own instead of widening the others'.
    """
    if stored.isEmpty():
        return stored
    keys = incoming.select(key, F.col(key).cast("string").alias("_text")).dropna()
    prefixes = [
        F.substring("_text", 1, length) for length in range(_MAX_PREFIX_LENGTH + 1)
    ]
    counts = keys.agg(
        *[F.approx_count_distinct(prefix, 0.2) for prefix in prefixes]
    ).first()
    prefix = [each for each, count in zip(prefixes, counts) if count <= _USUAL_RANGES][
        -1
    ]
    # Hashing makes the bound certain, which the estimate does not.
    groups = keys.groupBy(F.pmod(F.xxhash64(prefix), F.lit(_MOST_RANGES)))
    # Instants travel as numbers, since Python's own cover fewer years.
    is_instant = dict(keys.dtypes)[key] == "timestamp"
    plain, constant = (
        (F.unix_micros, F.timestamp_micros) if is_instant else (F.col, F.lit)
    )
    ranges = groups.agg(F.min(plain(key)), F.max(plain(key))).collect()
    tests = [
        F.col(key).between(*(constant(F.lit(end)) for end in ends))
        for _, *ends in ranges
    ]
    return stored.where(any_of([F.lit(False), *tests]))
