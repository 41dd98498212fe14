"""Test model quality on the largest sample's holdout set, and exact columns on edge-case data."""

import numpy as np
import pytest

from starloom.plans.models.customer_clusters import (
    cluster_customers,
    customer_value_clusters,
)
from starloom.plans.models.product_category import (
    product_category_model,
    predict_sub_categories,
)
from starloom.plans.models.record_linking import (
    PERSON_FIELDS,
    customer_link_accuracy,
    customer_record_linking,
    link_records,
)
from starloom.plans.models.return_risk import return_risk_model, score_orders
from starloom.plans.models.sales_forecast import category_sales_forecast, forecast_sales
from starloom.sql_models import model_sql
from tests import made_up
from tests.brute_force import warehouse as by_hand
from tests.brute_force.formats import group_by
from tests.helpers import frame, run_sql, collect_sorted_tuples
from tests.made_up import make_order_row


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def orders(data):
    return run_sql(model_sql("converted_orders"), data).to_pandas()


@pytest.fixture(scope="module")
def lines(data):
    return run_sql(model_sql("sales_lines"), data).to_pandas()


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    """Return synthetic edge-case tables and the directory they are written to."""
    tables = made_up.generate_edge_case_tables(seed=10)
    return tables, made_up.write_tables(tmp_path_factory.mktemp("odd"), tables)


def test_return_risk_scores_every_edge_case_order(spark, odd):
    tables, data_dir = odd
    returned_ids = {row["order_id"] for row in tables["return_rows"]}
    latest_batch_id = max(row["batch_id"] for row in tables["order_rows"])
    expected = [
        (
            order_id,
            order_id in returned_ids,
            all(row["batch_id"] == latest_batch_id for row in rows),
            True,
        )
        for (order_id,), rows in group_by(tables["order_rows"], "order_id").items()
        if order_id is not None
    ]
    scored_df = return_risk_model(spark, data_dir)
    assert collect_sorted_tuples(
        scored_df.withColumn("risk", scored_df["risk"].between(0, 1))
    ) == sorted(expected)


def test_edge_case_products_use_latest_batch_values(spark, odd):
    tables, data_dir = odd
    valid_rows = [
        r
        for r in tables["order_rows"]
        if None not in (r["product_id"], r["product_name"])
    ]
    expected = []
    for (product_id,), rows in group_by(valid_rows, "product_id").items():
        _, latest_rows = max(group_by(rows, "batch_id").items())
        values = [
            max(row[name] for row in latest_rows)
            for name in ("product_name", "sub_category")
        ]
        expected.append((product_id, *values, product_id[-1] in "05"))
    assert collect_sorted_tuples(
        product_category_model(spark, data_dir).drop("predicted")
    ) == sorted(expected)


def test_edge_case_customers_are_clustered_on_exact_rfm_features(spark, odd):
    tables, data_dir = odd
    sales_lines = by_hand.sales_lines(tables)
    latest_date = max(line["order_date"] for line in sales_lines)
    expected = [
        (
            customer_id,
            min((latest_date - line["order_date"]).days for line in customer_lines),
            len({line["order_id"] for line in customer_lines}),
            sum(line["sales"] for line in customer_lines),
        )
        for (customer_id,), customer_lines in group_by(
            sales_lines, "customer_id"
        ).items()
    ]
    clustered_df = customer_value_clusters(spark, data_dir).where(
        "cluster_no BETWEEN 0 AND 4"
    )
    assert collect_sorted_tuples(clustered_df.drop("cluster_no")) == sorted(expected)


def test_return_risk_meets_holdout_auc_threshold(spark, data, orders):
    scored_pdf = (
        return_risk_model(spark, data)
        .toArrow()
        .to_pandas()
        .set_index("order_id")
        .sort_index()
    )
    is_holdout = orders.groupby("order_id").batch_id.min() == orders.batch_id.max()
    assert (
        scored_pdf.is_test.to_dict() == is_holdout.to_dict()
        and scored_pdf.risk.between(0, 1).all()
    )
    test_pdf = scored_pdf[scored_pdf.is_test]
    num_positive = test_pdf.was_returned.sum()
    num_negative = (~test_pdf.was_returned).sum()
    u_statistic = (
        test_pdf.risk.rank()[test_pdf.was_returned].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert u_statistic / (num_positive * num_negative) >= 0.66


def test_holdout_labels_do_not_leak_into_risk_scores(spark):
    tables = made_up.generate_edge_case_tables(seed=8)
    orders_df = frame(spark, "order_rows", tables["order_rows"])
    base_returns = tables["return_rows"]
    all_returns = base_returns + [
        made_up.make_return_row(1, f"O{2**40}-{n}") for n in range(5)
    ]
    before_df, after_df = (
        score_orders(orders_df, frame(spark, "return_rows", r))
        for r in (base_returns, all_returns)
    )
    assert collect_sorted_tuples(
        before_df, "order_id", "was_returned"
    ) != collect_sorted_tuples(after_df, "order_id", "was_returned")
    assert collect_sorted_tuples(
        before_df, "order_id", "risk"
    ) == collect_sorted_tuples(after_df, "order_id", "risk")


def test_rare_category_and_long_shipping_delay_affect_risk(spark):
    orders = [
        make_order_row(1, 1, f"O{n}", category=f"common {n % 30}") for n in range(300)
    ]
    orders += [make_order_row(1, 1, f"R{n}", category="rare") for n in range(5)]
    orders += [
        make_order_row(1, 1, f"R{n}", ship_date="01/06/2021") for n in range(5, 10)
    ]
    holdout_ship_dates = {
        "rare": "04/03/2021",
        "common 0": "04/03/2021",
        "a": "01/06/2021",
        "b": "01/04/2021",
    }
    orders += [
        make_order_row(2, 1, name, category=name, ship_date=day)
        for name, day in holdout_ship_dates.items()
    ]
    returns_df = frame(
        spark, "return_rows", [made_up.make_return_row(1, f"R{n}") for n in range(10)]
    )
    risks = dict(
        collect_sorted_tuples(
            score_orders(frame(spark, "order_rows", orders), returns_df),
            "order_id",
            "risk",
        )
    )
    assert risks["rare"] > 5 * risks["common 0"] and risks["a"] > risks["b"]


def test_sub_category_model_meets_holdout_accuracy_threshold(spark, data):
    products_pdf = product_category_model(spark, data).toArrow().to_pandas()
    test_pdf = products_pdf[products_pdf.is_test].dropna(subset="sub_category")
    assert (test_pdf.predicted == test_pdf.sub_category).mean() >= 0.7
    assert set(products_pdf.predicted) <= set(
        products_pdf[~products_pdf.is_test].sub_category.dropna()
    )


@pytest.mark.parametrize("known", [None, "Desks"])
def test_sub_category_model_handles_zero_or_one_training_label(spark, known):
    rows = [("Oak desk", known, False), ("", "Lamps", True)]
    schema = "product_name string, sub_category string, is_test boolean"
    products_df = spark.createDataFrame(rows, schema)
    assert collect_sorted_tuples(predict_sub_categories(products_df), "predicted") == [
        (known,),
        (known,),
    ]


def test_clusters_are_compact_and_converged(spark, data, lines):
    customers_pdf = customer_value_clusters(spark, data).toArrow().to_pandas()
    features_pdf = customers_pdf.set_index("customer_id")[
        ["recency_days", "order_count", "sales"]
    ]
    by_customer = lines.groupby("customer_id")
    latest_date = lines.order_date.max()
    assert features_pdf.to_dict() == {
        "recency_days": {
            c: (latest_date - d).days for c, d in by_customer.order_date.max().items()
        },
        "order_count": by_customer.order_id.nunique().to_dict(),
        "sales": by_customer.sales.sum().to_dict(),
    }
    points = np.log1p(features_pdf.astype(float).clip(lower=0).to_numpy())
    points, labels = (points - points.mean(0)) / points.std(
        0
    ), customers_pdf.cluster_no.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == cluster].mean(0) for cluster in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize(("customers", "kinds"), [(1, 1), (7, 1), (7, 3)])
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, customers, kinds
):
    lines_df = spark.range(customers).selectExpr(
        "id AS customer_id",
        "id AS order_id",
        "DATE '2021-03-01' AS order_date",
        f"CAST(id % {kinds} AS decimal(18,4)) AS sales",
    )
    assignments = set(
        collect_sorted_tuples(cluster_customers(lines_df), "sales", "cluster_no")
    )
    assert len(assignments) == kinds and all(
        0 <= cluster_no <= 4 for _, cluster_no in assignments
    )


def test_forecast_error_is_within_threshold(spark, data, lines):
    rows = category_sales_forecast(spark, data).collect()
    months = lines.order_date.map(lambda day: day.replace(day=1))
    monthly_sales = lines.groupby(["category", months]).sales.sum().to_dict()
    assert len(rows) == 3 * lines.category.nunique()
    assert all(
        row.actual == monthly_sales.get((row.category, row.order_month), 0)
        for row in rows
    )
    total_abs_error = sum(abs(float(row.actual) - row.forecast) for row in rows)
    assert total_abs_error <= 0.2 * float(sum(row.actual for row in rows))


def test_forecast_extrapolates_trend_and_ignores_holdout_months(spark):
    lines_df = spark.range(33).selectExpr(
        "'Office' AS category",
        "add_months(DATE '2020-01-15', int(id)) AS order_date",
        "CAST(if(id < 30, 100 + id, 9999) AS decimal(18,4)) AS sales",
    )
    assert collect_sorted_tuples(forecast_sales(lines_df), "forecast") == [
        (130.0,),
        (131.0,),
        (132.0,),
    ]
    outlier_df = spark.sql(
        "SELECT 'Office', DATE '2002-01-15', CAST(1 AS decimal(18,4))"
    )
    with_outlier = collect_sorted_tuples(
        forecast_sales(lines_df.union(outlier_df)), "forecast"
    )
    assert [forecast for (forecast,) in with_outlier] == pytest.approx(
        [130, 131, 132], rel=0.03
    )


def test_forecast_trains_on_full_history_of_any_length(spark):
    def get_forecasts(train_months: int, sales_expr: str) -> list[float]:
        lines_df = spark.range(train_months + 3).selectExpr(
            "'Office' AS category",
            "add_months(DATE '2010-01-15', int(id)) AS order_date",
            f"CAST({sales_expr} AS decimal(18,4)) AS sales",
        )
        return [
            forecast
            for _, forecast in collect_sorted_tuples(
                forecast_sales(lines_df), "order_month", "forecast"
            )
        ]

    assert get_forecasts(0, "7") == [0, 0, 0] and get_forecasts(1, "7") == [7, 7, 7]
    assert get_forecasts(23, "100 + 10 * id") == [330, 340, 350]
    assert get_forecasts(24, "100 + 10 * id") == [340, 350, 360]
    assert (
        get_forecasts(120, "if(id < 12, 1000000, 100)")
        != get_forecasts(120, "100")
        == [100] * 3
    )


def test_record_linking_meets_precision_and_recall_thresholds(spark, data):
    rows = customer_link_accuracy(spark, data).collect()
    assert len(rows) == 2
    assert all(row.precision >= 0.99 and row.recall >= 0.95 for row in rows), rows


def test_record_linking_tolerates_typos_and_rejects_uncertain_matches(spark):
    # All personal data in this test is synthetic.
    customers = [
        (1, "Veska", "Vonzač", "1962-04-07", "Veneto"),
        (2, "Lino", "Rossi", "1970-01-01", "Lazio"),
        (3, "Lino", "Rossi", "1985-05-05", "Lazio"),
    ]
    expected_links = {
        ("VESK ", "Vonzač", "04/07/1962", None): 1,
        (None, "Vonzač", "07/04/1962", "veneto"): 1,
        ("Lino; Maria", "Rossi", "1985-05-05 00:00:00", "Lazio"): 3,
        ("Lino", "Rossi", None, "Lazio"): None,
        ("Veska", "Vonzač", "1999-09-09", "Veneto"): None,
        (None, None, None, None): None,
    }
    schema = ", ".join(f"{name} string" for name in PERSON_FIELDS)
    links_df = link_records(
        spark.createDataFrame(
            [(n, *record) for n, record in enumerate(expected_links)],
            f"id int, {schema}",
        ),
        spark.createDataFrame(customers, f"numero_cliente bigint, {schema}"),
    )
    assert collect_sorted_tuples(links_df, "id", "numero_cliente") == list(
        enumerate(expected_links.values())
    )


def test_record_linking_flags_duplicates_as_ambiguous_and_matches_common_names(
    spark, tmp_path
):
    # All personal data in this test is synthetic.
    people = [("Ada", "Verdi", "1980-03-04", "Lazio")] * 2 + [
        ("Zeno", "Verdi", "1980-04-03", "Lazio")
    ]
    people += [
        ("Lino", "Rossi", f"{1900 + n}-01-01" if n != 47 else None, "Lazio")
        for n in range(99)
    ]
    columns = made_up.SCHEMAS["customer_registry"]
    records = [
        ";Ada;Verdi;04/03/1980;Lazio",
        "x;Lino;Rossi;05/05/2005;Lazio",
        "1;Has;Number",
        ";No;One",
    ]
    header = "NumeroCliente;Nome;Cognome;DataNascita;Regione"
    tables = {
        "customer_registry": [
            dict(zip(columns, (n, *person))) for n, person in enumerate(people)
        ],
        "customer_files": made_up.files(["\n".join([header, *records])]),
    }
    links_df = customer_record_linking(spark, made_up.write_tables(tmp_path, tables))
    expected = [(1, "ambiguous", None), (2, "linked", 50), (4, "unmatched", None)]
    assert (
        collect_sorted_tuples(links_df, "record_no", "status", "numero_cliente")
        == expected
    )
