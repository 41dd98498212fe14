"""Import customers, invoices and expenses from a document database export."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.reshape import lookup_nested, project_nested
from starloom.plans.inputs import read_document_lines
from starloom.sources.decoded import DecodeResult
from starloom.sources.documents import (
    decode_documents,
    is_at_instant,
    get_latest_versions,
    read_documents,
)
from starloom.storage import job_root, stage

CUSTOMERS = "clienti"
INVOICES = "fatture"
EXPENSES = "spese"

# Default read schema for each collection.
SCHEMAS = {
    CUSTOMERS: "id_cliente bigint, nome string",
    INVOICES: "id_fattura bigint, id_cliente bigint, data_fattura timestamp, importo double",
    EXPENSES: "data_spesa timestamp, categoria string, importo double",
}
_ALL_FIELDS = """
    id_cliente bigint, id_fattura bigint, nome string, categoria string, importo double,
    data_fattura timestamp, data_spesa timestamp
"""
# Default timestamps to look up: one on a whole second and one 100 ms later.
_AUDITED_TIMESTAMPS = (
    datetime.datetime(2020, 3, 1, 8, 0, 0, tzinfo=datetime.UTC),
    datetime.datetime(2020, 3, 1, 8, 0, 0, 100_000, tzinfo=datetime.UTC),
)


def read_collection(
    spark: SparkSession, data_dir: str, collection: str, schema: str | None = None
) -> DataFrame:
    """Read the current documents of a collection, using ``schema`` or its default schema."""
    lines = read_document_lines(spark, data_dir)
    return read_documents(lines, collection, schema or SCHEMAS[collection])


def decode_collections(lines: DataFrame) -> DecodeResult:
    """Decode all three collections into a common schema, with timestamps in ``occurred_at``."""
    collection = F.col("collection_name")
    occurred_at = F.when(collection == INVOICES, F.col("data_fattura")).when(
        collection == EXPENSES, F.col("data_spesa")
    )
    lines = lines.where(collection.isin(*SCHEMAS))
    fields = ["object_id", "id_cliente", "id_fattura", "nome", "categoria", "importo"]
    return decode_documents(lines, _ALL_FIELDS).select(*fields, occurred_at=occurred_at)


def document_collections_import(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the export as typed rows, one per document, with object ids and dates unwrapped."""
    decoded = decode_collections(read_document_lines(spark, data_dir))
    lines = decoded.store(f"{job_root(spark, 'import', root)}/document_lines").rows
    key_cols = ["collection_name", "object_id"]
    return get_latest_versions(lines).select(*key_cols, *lines.drop(*key_cols).columns)


def document_invoices_over_amount(
    spark: SparkSession, data_dir: str, amount: float = 65
) -> DataFrame:
    """Return the number, date and amount of each invoice that exceeds ``amount``."""
    invoices = read_collection(spark, data_dir, INVOICES)
    return invoices.where(F.col("importo") > amount).select(
        "id_fattura", "data_fattura", "importo"
    )


def document_customer_invoices(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Return each customer with an array of their invoice amounts in ascending order.

    If ``preview`` is set, return at most three arbitrary rows.
    """
    customers = stage(read_collection(spark, data_dir, CUSTOMERS, "id_cliente bigint"))
    invoices = read_collection(
        spark, data_dir, INVOICES, "id_cliente bigint, importo double"
    )
    amounts = invoices.select("id_cliente", "importo")
    nested = lookup_nested(
        customers, amounts, "id_cliente", "id_cliente", as_="fatture"
    )
    result = project_nested(nested, ["id_cliente", "fatture.importo"])
    return result.limit(3) if preview else result


def document_expenses_at_instant(
    spark: SparkSession,
    data_dir: str,
    instants: Sequence[datetime.datetime] = _AUDITED_TIMESTAMPS,
) -> DataFrame:
    """Return the expenses booked at ``instants``, to the millisecond, regardless of UTC offset."""
    expenses = read_collection(spark, data_dir, EXPENSES)
    matched = expenses.where(is_at_instant("data_spesa", instants))
    return matched.select("object_id", "data_spesa", "categoria", "importo")
