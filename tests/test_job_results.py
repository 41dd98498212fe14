"""Compare every job that has an exact result with its SQL model or brute-force reference.

Each job runs on sample, synthetic edge-case and empty tables. Override this with ``TEST_DATASETS``,
a comma-separated list of directories under ``TEST_DATA_DIR`` or ``made-up-<seed>`` entries.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from starloom.catalog import all_jobs
from starloom.sql_models import model_files, model_sql
from tests import made_up
from tests.brute_force import imports, warehouse
from tests.helpers import assert_same_rows, python_tables, run_sql

DATASETS = os.environ.get("TEST_DATASETS", "sf0.01,made-up-1,empty").split(",")
JOBS = all_jobs()

SQL_MODELS = {name: name for name in model_files() if name in JOBS} | {
    "silver_orders_load": "silver_orders",
    "sales_lines_load": "sales_lines",
    "sales_corrections_merge": "current_sales",
    "stream_sales_lines": "sales_lines",
    "stream_product_upsert": "current_products",
    "stream_return_matches": "return_matches",
}
BRUTE_FORCE_REFERENCES = {
    name: getattr(module, name)
    for module in (warehouse, imports)
    for name in JOBS
    if hasattr(module, name)
}
# Jobs that produce estimates, model predictions or free-text reasons are tested separately.
JOBS_WITHOUT_REFERENCE = sorted(
    set(JOBS) - set(SQL_MODELS) - set(BRUTE_FORCE_REFERENCES)
)

NATURAL_KEYS = {
    "sales_key": ("order_id", "product_id"),
    "customer_key": ("customer_id",),
    "city_key": ("city", "postal_code"),
    "product_key": ("product_id",),
}
# Surrogate keys whose full sequence appears in a job's result, mapped to their ordering column.
GAPLESS_KEYS = {
    "dim_customer_upsert": {"customer_key": "first_batch_id"},
    "dim_city_upsert": {"city_key": "first_batch_id"},
    "dim_product_upsert": {"product_key": "first_batch_id"},
    "fact_sales_load": {"sales_key": "batch_id"},
    "star_rebuild": {key: key for key in ("customer_key", "city_key", "product_key")},
}

pytestmark = pytest.mark.parametrize("dataset", DATASETS)


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    def prepare_dataset_dir(dataset):
        if dataset == "empty":
            return made_up.write_tables(tmp_path_factory.mktemp(dataset), {})
        if dataset.startswith("made-up-"):
            tables = made_up.generate_edge_case_tables(
                seed=int(dataset.removeprefix("made-up-"))
            )
            return made_up.write_tables(tmp_path_factory.mktemp(dataset), tables)
        return str(data_root / dataset)

    return {dataset: prepare_dataset_dir(dataset) for dataset in DATASETS}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently, since a single job on small tables leaves cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    selected = dict.fromkeys(
        itemgetter("job", "dataset")(test.callspec.params) for test in tests
    )

    def run_job(job, dataset):
        return JOBS[job](spark, folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {params: pool.submit(run_job, *params) for params in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_MODELS)
def test_job_matches_sql_model(results, folders, job, dataset):
    actual = results[job, dataset].result()
    expected = run_sql(model_sql(SQL_MODELS[job]), folders[dataset])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("job", BRUTE_FORCE_REFERENCES)
def test_job_matches_brute_force_reference(results, folders, job, dataset):
    actual = results[job, dataset].result()
    surrogate_keys = [name for name in actual.column_names if name in NATURAL_KEYS]
    expected = BRUTE_FORCE_REFERENCES[job](python_tables(folders[dataset]))
    assert_same_rows(actual.drop_columns(surrogate_keys).to_pylist(), expected)

    rows = actual.to_pylist()
    for key in surrogate_keys:
        key_pairs = {
            (row[key], tuple(row[name] for name in NATURAL_KEYS[key])) for row in rows
        }
        assert (
            len(key_pairs) == len(dict(key_pairs)) == len(set(dict(key_pairs).values()))
        )
    for key, order_col in GAPLESS_KEYS.get(job, {}).items():
        ordered_keys = [
            value for _, value in sorted({(row[order_col], row[key]) for row in rows})
        ]
        assert ordered_keys == list(range(1, len(ordered_keys) + 1))


@pytest.mark.parametrize("job", JOBS_WITHOUT_REFERENCE)
def test_job_without_reference_returns_rows_unless_input_is_empty(
    results, job, dataset
):
    assert results[job, dataset].result().num_rows > 0 or dataset == "empty"
