"""Append silver batches to the sales fact table, loading each batch atomically."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.operators.calendar import lookup_date_roles
from starloom.operators.constraints import count_rule_violations
from starloom.operators.dimensions import Dimension, lookup_keys
from starloom.operators.execution import run_concurrently
from starloom.operators.matching import new_members, prune_by_key_ranges
from starloom.operators.numbering import number_staged_rows
from starloom.plans.inputs import read_bronze
from starloom.plans.warehouse.batches import (
    Rejection,
    filter_after_batch,
    chunk_batch_ids,
    get_accepted_batch_ids,
    filter_batches,
    one_by_one,
    collect_rejections,
    report_rejections,
)
from starloom.plans.warehouse.dimensions import load_dimensions
from starloom.plans.warehouse.gold import Gold
from starloom.plans.warehouse.model import (
    CITY,
    CUSTOMER,
    DATE_FIELDS,
    FOREIGN_KEYS,
    LINE_KEY,
    MEASURES,
)
from starloom.plans.warehouse.silver import clean_history
from starloom.storage import job_root, stage

OnExisting = Literal["reject", "skip"]
# Number of order lines shared by each set of sources. A source is a batch id or the stored facts.
SharedLineCounts = dict[frozenset[int | str], int]
_STORED = "stored"

# Replay detection collects the distinct sets of batches that share an order line. This limit on
# batches per append keeps the number of sets below 2**17, regardless of row count.
_BATCHES_PER_APPEND = 16


def resolve_foreign_keys(
    lines: DataFrame, members: Mapping[Dimension, DataFrame], calendar: DataFrame
) -> DataFrame:
    """Add the five foreign keys to each order line, using null where a lookup fails."""
    facts = lookup_date_roles(lines, calendar, DATE_FIELDS)
    for dimension, dimension_df in members.items():
        facts = lookup_keys(facts, dimension_df, dimension)
    return facts


def load_fact(
    gold: Gold,
    silver: DataFrame,
    batch_ids: Sequence[int],
    on_existing: OnExisting = "reject",
    compared: SharedLineCounts | None = None,
) -> list[Rejection]:
    """Append the given silver batches in ascending order. Their dimensions must be loaded first.

    A batch is rejected if a lookup fails or, unless ``on_existing`` is ``skip``, if it duplicates
    a stored order line. Batches already applied are not appended again. ``silver`` must be read
    from single-batch files, as in the silver table; surrogate keys derive from row positions.
    For a batch from :func:`iter_batch_overlaps`, pass its overlap counts as ``compared``.
    """
    rejections = []
    for chunk in chunk_batch_ids(
        batch_ids, 1 if on_existing == "skip" else _BATCHES_PER_APPEND
    ):
        lines = filter_batches(silver, chunk)
        prior_partitions = _get_parts_before(gold, chunk[0])
        # A multi-batch chunk broadcasts each dimension once; single batches would each rebroadcast.
        members = (
            gold.members() if len(chunk) > 1 else gold.for_batch_joins(gold.members())
        )
        if compared is not None and on_existing == "reject":
            lookup_rejections = _check_lookups(gold, lines, members)
            overlap_counts = compared
        else:
            stored = prune_by_key_ranges(
                gold.facts.read_parts(prior_partitions), lines, "order_id"
            )
            if on_existing == "skip":
                lines = stage(new_members(lines, stored, LINE_KEY), by="batch_id")
            lookup_task = partial(_check_lookups, gold, lines, members)
            overlap_task = partial(_count_shared_lines, lines, stored, chunk)
            lookup_rejections, overlap_counts = run_concurrently(
                gold.spark, [lookup_task, overlap_task]
            )
        rejections += lookup_rejections
        rejections += _reject_replayed_batches(
            get_accepted_batch_ids(chunk, rejections), overlap_counts, prior_partitions
        )
        _append_facts(gold, lines, members, get_accepted_batch_ids(chunk, rejections))
    return sorted(rejections)


def iter_batch_overlaps(
    gold: Gold, silver: DataFrame, batch_ids: Sequence[int]
) -> Iterator[tuple[int, SharedLineCounts]]:
    """Yield each batch id with its overlap counts. Load each batch before advancing the iterator.

    Overlaps do not depend on which batches are accepted, so they are computed once per chunk even
    when batches are appended individually. This avoids comparing every batch with all stored facts.
    """
    applied_ids = {
        batch_id for batch_id in batch_ids if gold.facts.has_applied(batch_id)
    }
    for chunk in one_by_one(applied_ids) + chunk_batch_ids(
        set(batch_ids) - applied_ids, _BATCHES_PER_APPEND
    ):
        lines = filter_batches(silver, chunk)
        prior_facts = gold.facts.read_parts(_get_parts_before(gold, chunk[0]))
        overlap_counts = _count_shared_lines(
            lines, prune_by_key_ranges(prior_facts, lines, "order_id"), chunk
        )
        for batch_id in chunk:
            yield batch_id, overlap_counts


def maintain_star(
    orders: DataFrame, returns: DataFrame, root: str | None = None
) -> Gold:
    """Incrementally load the gold layer from bronze history.

    Each dimension validates each batch independently. The fact table then loads the batches whose
    dimension members all exist.
    """
    spark = orders.sparkSession
    root = job_root(spark, "star", root)
    gold = Gold(spark, root)
    orders = filter_after_batch(orders, gold.facts.version.load_id)
    clean_task = partial(clean_history, orders, returns, by="batch_id")
    silver, _ = run_concurrently(spark, [clean_task, gold.create])
    report_rejections(spark, root, silver.rejections)
    report_rejections(spark, root, load_dimensions(gold, silver.rows, silver.batch_ids))
    report_rejections(spark, root, load_fact(gold, silver.rows, silver.batch_ids))
    return gold


def fact_sales_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the dimensions and sales facts, and return the facts with natural and surrogate keys."""
    star = maintain_star(*read_bronze(spark, data_dir), root).star(CUSTOMER, CITY)
    key_columns = [*LINE_KEY, *CUSTOMER.natural_key, *CITY.natural_key, *FOREIGN_KEYS]
    return star.select("sales_key", "batch_id", *key_columns, "ship_mode", *MEASURES)


def sales_with_customer(
    spark: SparkSession, data_dir: str, root: str | None = None, preview: bool = False
) -> DataFrame:
    """Return every sales fact joined to its customer's current attributes.

    With ``preview``, return up to ten arbitrary rows.
    """
    star = maintain_star(*read_bronze(spark, data_dir), root).star(CUSTOMER)
    date_keys = [f"{role}_key" for role in DATE_FIELDS]
    sales = star.select(
        *LINE_KEY, *date_keys, "ship_mode", *MEASURES, *CUSTOMER.columns
    )
    return sales.limit(10) if preview else sales


def _get_parts_before(gold: Gold, batch_id: int) -> list[int]:
    """List fact partitions before ``batch_id``, so a retry is not flagged as its own replay."""
    return [partition for partition in gold.facts.parts() if partition < batch_id]


def _check_lookups(
    gold: Gold, lines: DataFrame, members: Mapping[Dimension, DataFrame]
) -> list[Rejection]:
    """Return rejections for unresolved foreign keys. Reads only key columns and writes nothing."""
    rules = {
        f"unknown {key.removesuffix('_key')}": F.isnull(key) for key in FOREIGN_KEYS
    }
    resolved_df = resolve_foreign_keys(lines, members, gold.calendar.read())
    return collect_rejections(
        count_rule_violations(resolved_df, first_matching_label(rules), ["batch_id"]),
        "fact",
    )


def _count_shared_lines(
    lines: DataFrame, stored: DataFrame, batch_ids: Sequence[int]
) -> SharedLineCounts:
    """Count order lines found in multiple sources, encoding each set of sources as a bitmask."""
    sources = [_STORED, *batch_ids]
    source_index = F.array_position(F.lit(list(batch_ids)), F.col("batch_id")).cast(
        "int"
    )
    incoming_keys = lines.select(*LINE_KEY, source_index.alias("place"))
    existing_keys = stored.selectExpr(*LINE_KEY, "0 AS place").dropna()
    all_keys = incoming_keys.union(existing_keys)
    # Regardless of batch count, each task gets one split's worth of keys, and each order line
    # has one row per source.
    all_keys = all_keys.repartition(max(all_keys.rdd.getNumPartitions(), 1), *LINE_KEY)
    line_window = Window.partitionBy(*LINE_KEY).orderBy("place")
    unbounded_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    overlaps_df = all_keys.select(
        F.expr("bit_or(shiftleft(1L, place))").over(unbounded_window).alias("bits"),
        F.row_number().over(line_window).alias("copy"),
    ).where("bit_count(bits) > 1 AND copy = 1")
    return {
        frozenset(
            source for index, source in enumerate(sources) if bitmask >> index & 1
        ): count
        for bitmask, count in overlaps_df.groupBy("bits").count().collect()
    }


def _reject_replayed_batches(
    batch_ids: Sequence[int],
    overlap_counts: SharedLineCounts,
    prior_batch_ids: Sequence[int],
) -> list[Rejection]:
    """Reject each batch that shares a line with the stored facts or an earlier accepted batch."""
    accepted_sources = {_STORED, *prior_batch_ids}
    rejections = []
    for batch_id in batch_ids:
        duplicate_count = sum(
            count
            for sources, count in overlap_counts.items()
            if batch_id in sources and sources & accepted_sources
        )
        if duplicate_count:
            rule = f"({', '.join(LINE_KEY)}) already stored"
            rejections.append(Rejection(batch_id, "fact", rule, duplicate_count))
        else:
            accepted_sources.add(batch_id)
    return rejections


def _append_facts(
    gold: Gold,
    lines: DataFrame,
    members: Mapping[Dimension, DataFrame],
    accepted_ids: Sequence[int],
) -> None:
    """Append accepted batches that have not been applied yet, one partition per batch."""
    table = gold.facts
    if pending_ids := [
        batch_id for batch_id in accepted_ids if not table.has_applied(batch_id)
    ]:
        new_lines = filter_batches(lines, pending_ids)
        keyed = number_staged_rows(
            new_lines, "sales_key", table.version.last_key, "batch_id"
        )
        facts = resolve_foreign_keys(keyed.rows, members, gold.calendar.read())
        draft = table.draft(facts, by="batch_id")
        table.append(draft, load_id=pending_ids[-1], last_key=keyed.last_key)
