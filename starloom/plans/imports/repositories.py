"""Import repositories from the stored API responses of a code-hosting service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.variants import json_fields
from starloom.operators.matching import new_members
from starloom.operators.reshape import explode_list
from starloom.plans.inputs import read_table
from starloom.sources.api import parse_api_responses
from starloom.sources.decoded import DecodeResult
from starloom.storage import Table, job_root, stage, staging_scope
from starloom.storage.merging import merge_changes, read_with_parts

_RESPONSE_BODY_SCHEMA = """
    name string, owner struct<html_url: string>, description string, topics array<string>
"""
_REPOSITORY_KEY = ("owner_url", "name")
# Ordering columns for deduplication: the record with the greatest values is the latest.
_RECENCY_COLUMNS = ("last_fetched_at", "response_id", "item_no")
_SNAPSHOT_SCHEMA = """
    owner_url string, name string, description string, topics array<string>,
    first_fetched_at timestamp, last_fetched_at timestamp, sightings bigint,
    response_id bigint, item_no int
"""


def decode_repositories(responses: DataFrame) -> DecodeResult:
    """Parse each successful response (a JSON object or array) into one row per repository."""
    fields = json_fields("record", StructType.fromDDL(_RESPONSE_BODY_SCHEMA))
    responses = responses.select("response_id", "fetched_at", "status_code", "body")
    return parse_api_responses(responses).select(
        item_no=F.col("record_no"),
        name=fields["name"],
        owner_url=fields["owner"]["html_url"],
        description=fields["description"],
        topics=fields["topics"],
    )


class RepositorySnapshot:
    """The latest row per repository, stored under ``root``. Responses may arrive out of order."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = Table(spark, f"{root}/repository_snapshot", _SNAPSHOT_SCHEMA)
        self._applied = Table(spark, f"{root}/applied_responses", "response_id bigint")

    def read(self) -> DataFrame:
        return self.table.read().drop("response_id", "item_no")

    def upsert(self, responses: DataFrame) -> None:
        """Merge responses into the snapshot idempotently, skipping those already applied.

        The new response ids are written first, to a partition that is treated as applied only
        once the snapshot has committed the same load id.
        """
        load_id = (self.table.version.load_id or 0) + 1
        pending = new_members(
            responses, self._applied.read_parts(range(load_id)), ["response_id"]
        )
        self._applied.replace_parts(
            [load_id], self._applied.draft(pending, by=F.lit(load_id))
        )

        records = decode_repositories(pending).rows.dropna(subset=list(_REPOSITORY_KEY))
        records = records.selectExpr(
            "*",
            "fetched_at AS first_fetched_at",
            "fetched_at AS last_fetched_at",
            "1L AS sightings",
            "bigint(NULL) AS stored_part",
        )
        with staging_scope():
            updates = stage(_deduplicate_repositories(records))
            existing = read_with_parts(self.table).join(
                updates, list(_REPOSITORY_KEY), "left_semi"
            )
            changes = stage(_deduplicate_repositories(existing.unionByName(updates)))
            merge_changes(self.table, changes, _REPOSITORY_KEY, load_id=load_id)


def api_repositories_import(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Decode the successful API responses into one row per repository and response."""
    decoded = decode_repositories(read_table(spark, data_dir, "api_responses"))
    return decoded.store(f"{job_root(spark, 'import', root)}/repositories").rows.drop(
        "fetched_at"
    )


def api_repository_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each fetched repository into one row per topic, with its name and owner."""
    repositories = decode_repositories(
        read_table(spark, data_dir, "api_responses")
    ).rows
    topics = explode_list(repositories, "topics", "topic_no", "topic")
    return topics.select(
        "response_id", "item_no", "topic_no", "name", "owner_url", "topic"
    )


def repository_snapshot_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the latest row per repository; an older fetch never overwrites a newer one."""
    snapshot = RepositorySnapshot(spark, job_root(spark, "repositories", root))
    snapshot.upsert(read_table(spark, data_dir, "api_responses"))
    return snapshot.read()


def _deduplicate_repositories(records: DataFrame) -> DataFrame:
    aggregated = records.groupBy(*_REPOSITORY_KEY).agg(
        F.max(F.struct(*_RECENCY_COLUMNS, "description", "topics")).alias("latest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.sum("sightings").alias("sightings"),
        F.max("stored_part").alias("stored_part"),
    )
    return aggregated.select("*", "latest.*").drop("latest")
