"""In-memory reference implementation of the warehouse, loading batches sequentially."""

from collections import Counter
from itertools import combinations

from tests.brute_force.formats import (
    csv_records,
    day_first,
    decimal,
    group_by,
    select_columns,
    plain_records,
    whole,
)

ORDER_FIELDS = """
    row_id order_id order_date ship_date ship_mode customer_id customer_name segment country city
    state postal_code region product_id category sub_category product_name sales quantity discount
    profit
""".split()
FIELDS = {"orders": ORDER_FIELDS, "returns": ["returned", "order_id"]}
ORDER_LINE_KEY = ("order_id", "product_id")
DATE_COLUMNS = ("order_date", "ship_date")
MEASURES = ("sales", "quantity", "discount", "profit")
FIELD_PARSERS = {
    "row_id": whole,
    **dict.fromkeys(DATE_COLUMNS, day_first),
    **dict.fromkeys(MEASURES, decimal),
}
NULLABLE_FIELDS = ("ship_mode", "segment", "state", "region")
DIMENSIONS = {
    "city": (("city", "postal_code"), ("country", "state", "region")),
    "customer": (("customer_id",), ("customer_name", "segment")),
    "product": (("product_id",), ("category", "sub_category", "product_name")),
}


def _exceeds_max_length(values):
    return any(value is not None and len(value) > 255 for value in values)


def _key(row, names):
    return tuple(row[name] for name in names)


def _values(rows, name):
    return {row[name] for row in rows} - {None}


def _build_date_keys(row):
    return {f"{name}_key": int(row[name].strftime("%Y%m%d")) for name in DATE_COLUMNS}


def _audit_and_parse_file(file, parser=csv_records):
    """Return the audit record and bronze rows for a delivery file."""
    audit = select_columns(file, "file_id", "batch_id", "kind")
    records = parser(file["content"])
    if records is None:
        empty_counts = dict.fromkeys(["records", "wrong_width", "too_long"])
        return {**audit, "verdict": "malformed", **empty_counts}, []
    columns, data = FIELDS[file["kind"]], records[1:]
    error_counts = {
        "wrong_width": sum(len(record) != len(columns) for record in data),
        "too_long": sum(map(_exceeds_max_length, data)),
    }
    status = next((name for name, count in error_counts.items() if count), "ok")
    rows = [
        select_columns(file, "file_id", "batch_id") | dict(zip(columns, record))
        for record in data
    ]
    return {**audit, "verdict": status, "records": len(data), **error_counts}, rows * (
        status == "ok"
    )


def _load_bronze_rows(tables, kind, parser=csv_records):
    files = [file for file in tables["delivery_files"] if file["kind"] == kind]
    return [row for file in files for row in _audit_and_parse_file(file, parser)[1]]


def bronze_orders_load(tables):
    return _load_bronze_rows(tables, "orders")


def bronze_returns_load(tables):
    return _load_bronze_rows(tables, "returns")


def bronze_plain_load(tables):
    return _load_bronze_rows(tables, "orders", plain_records)


def delivery_file_audit(tables):
    return [
        _audit_and_parse_file(file)[0]
        for file in tables["delivery_files"]
        if file["kind"] in FIELDS
    ]


def stream_bronze_ingest(tables):
    for (batch_id, kind), files in group_by(
        tables["delivery_files"], "batch_id", "kind"
    ).items():
        if kind in FIELDS:
            loaded_count = sum(
                _audit_and_parse_file(file)[0]["verdict"] == "ok" for file in files
            )
            rows = _load_bronze_rows({"delivery_files": files}, kind)
            yield {
                "batch_id": batch_id,
                "kind": kind,
                "files_loaded": loaded_count,
                "files_refused": len(files) - loaded_count,
                "records": len(rows),
                "order_count": len({row["order_id"] for row in rows} - {None}),
            }


def _get_latest_unreturned_rows(orders, returns):
    """Yield the rows with the highest ``row_id`` for each unreturned order line in a batch.

    Row IDs are compared as strings.
    """
    returned_order_ids = {row["order_id"] for row in returns} - {None}
    for (order_id, _), rows in group_by(orders, *ORDER_LINE_KEY).items():
        max_row_id = max(
            (row["row_id"] for row in rows if row["row_id"] is not None), default=None
        )
        if order_id not in returned_order_ids:
            yield [
                select_columns(row, "batch_id", *ORDER_FIELDS)
                for row in rows
                if row["row_id"] == max_row_id
            ]


def _cast_row(row):
    return row | {name: parse(row[name]) for name, parse in FIELD_PARSERS.items()}


def _build_silver_rows(orders, returns):
    """Return the silver rows for a batch, or ``None`` if the batch fails validation."""
    lines = list(_get_latest_unreturned_rows(orders, returns))
    rows = [_cast_row(line[0]) for line in lines]
    required = [*FIELD_PARSERS, *ORDER_LINE_KEY, "customer_id", "customer_name"]
    if (
        any(
            len(line) > 1 or _exceeds_max_length(_key(line[0], ORDER_FIELDS))
            for line in lines
        )
        or any(None in _key(row, required) for row in rows)
        or len({row["row_id"] for row in rows}) < len(rows)
    ):
        return None
    return rows


def _iter_batches(tables):
    returns = group_by(tables["return_rows"], "batch_id")
    for batch_key, orders in sorted(group_by(tables["order_rows"], "batch_id").items()):
        yield batch_key[0], orders, returns[batch_key]


class GoldLayer:
    def __init__(self):
        self.members = {name: {} for name in DIMENSIONS}
        self.facts = {}
        self.changes = []
        self.missing = Counter()

    def upsert(self, name, batch_id, rows):
        natural_key, attributes = DIMENSIONS[name]
        if name == "product":
            rows = [
                group[0]
                | {"product_name": max(_values(group, "product_name"), default=None)}
                for group in group_by(
                    rows, "product_id", "category", "sub_category"
                ).values()
            ]
        incoming = {(_key(row, natural_key), _key(row, attributes)) for row in rows}
        required = [
            column
            for column in natural_key + attributes
            if column not in NULLABLE_FIELDS
        ]
        if len(dict(incoming)) < len(incoming) or any(
            None in _key(row, required) for row in rows
        ):
            return False
        for key, values in incoming:
            new, old = dict(zip(attributes, values)), self.members[name].get(key)
            changed_columns = old and sorted(
                column for column in new if new[column] != old[column]
            )
            if old is None or changed_columns:
                first_batch_id = old["first_batch_id"] if old else batch_id
                audit_fields = {
                    "first_batch_id": first_batch_id,
                    "changed_batch_id": batch_id,
                }
                self.members[name][key] = (
                    dict(zip(natural_key, key)) | new | audit_fields
                )
                self.changes.append(
                    {
                        "dimension": name,
                        "batch_id": batch_id,
                        "natural_key": key[0],
                        "postal_code": key[1] if name == "city" else None,
                        "change_kind": "update" if old else "insert",
                        "changed_columns": old and ",".join(changed_columns),
                    }
                )
        return True

    def append(self, batch_id, rows):
        missing_keys = Counter()
        for row in rows:
            for name, (natural_key, _) in DIMENSIONS.items():
                if _key(row, natural_key) not in self.members[name]:
                    missing_keys[batch_id, name, _key(row, natural_key)] += 1
            for name in DATE_COLUMNS:
                if not 2000 <= row[name].year <= 2050:
                    missing_keys[batch_id, name, (row[name].isoformat(),)] += 1
        self.missing += missing_keys
        if missing_keys or any(_key(row, ORDER_LINE_KEY) in self.facts for row in rows):
            return False
        self.facts |= {_key(row, ORDER_LINE_KEY): row for row in rows}
        return True

    def current(self, fact, name):
        natural_key, attributes = DIMENSIONS[name]
        return select_columns(
            self.members[name][_key(fact, natural_key)], *natural_key, *attributes
        )


def _build_gold_layer(tables):
    gold = GoldLayer()
    for batch_id, orders, returns in _iter_batches(tables):
        rows = _build_silver_rows(orders, returns) or []
        for name in DIMENSIONS:
            gold.upsert(name, batch_id, rows)
        gold.append(batch_id, rows)
    return gold


def rejecting_stages(tables):
    gold = GoldLayer()
    for batch_id, orders, returns in _iter_batches(tables):
        rows = _build_silver_rows(orders, returns)
        accepted = {
            name: gold.upsert(name, batch_id, rows or []) for name in DIMENSIONS
        }
        accepted |= {
            "silver": rows is not None,
            "fact": gold.append(batch_id, rows or []),
        }
        yield from ((batch_id, stage) for stage in accepted if not accepted[stage])


def dim_city_upsert(tables):
    return _build_gold_layer(tables).members["city"].values()


def dim_customer_upsert(tables):
    return _build_gold_layer(tables).members["customer"].values()


def dim_product_upsert(tables):
    return _build_gold_layer(tables).members["product"].values()


def dimension_change_log(tables):
    return _build_gold_layer(tables).changes


def customer_upsert_preview(tables):
    gold, previous_snapshot = GoldLayer(), {}
    customers = gold.members["customer"]
    for batch_id, orders, returns in _iter_batches(tables):
        rows = _build_silver_rows(orders, returns)
        snapshot = dict(customers)
        if rows and gold.upsert("customer", batch_id, rows):
            previous_snapshot = snapshot
    for key, new in customers.items():
        old = previous_snapshot.get(key, {})
        if new != old:
            yield {
                "customer_id": key[0],
                "change_kind": "update" if old else "insert",
                **select_columns(new, "customer_name", "segment"),
                "old_customer_name": old.get("customer_name"),
                "old_segment": old.get("segment"),
            }


def fact_sales_load(tables):
    for fact in _build_gold_layer(tables).facts.values():
        keys = select_columns(
            fact, "batch_id", *ORDER_LINE_KEY, "customer_id", "city", "postal_code"
        )
        yield keys | _build_date_keys(fact) | select_columns(
            fact, "ship_mode", *MEASURES
        )


def sales_summary_refresh(tables):
    gold, summary = GoldLayer(), {}
    group_columns = ("order_month", "segment", "region", "category")
    for batch_id, orders, returns in _iter_batches(tables):
        rows = _build_silver_rows(orders, returns) or []
        for name in DIMENSIONS:
            gold.upsert(name, batch_id, rows)
        gold.append(batch_id, rows)
        enriched_facts = [
            fact | {"order_month": fact["order_date"].replace(day=1)}
            for fact in gold.facts.values()
        ]
        for name in DIMENSIONS:
            enriched_facts = [
                fact | gold.current(fact, name) for fact in enriched_facts
            ]
        previous, summary = summary, {}
        for key, facts in group_by(enriched_facts, *group_columns).items():
            sums = {
                name: sum(f[name] for f in facts)
                for name in ("sales", "quantity", "profit")
            }
            row = dict(zip(group_columns, key)) | {"line_count": len(facts)} | sums
            is_unchanged = row.items() <= previous.get(key, {}).items()
            summary[key] = (
                previous[key] if is_unchanged else row | {"changed_batch_id": batch_id}
            )
    return summary.values()


def sales_with_customer(tables):
    gold = _build_gold_layer(tables)
    for fact in gold.facts.values():
        fact_fields = (
            select_columns(fact, *ORDER_LINE_KEY)
            | _build_date_keys(fact)
            | select_columns(fact, "ship_mode", *MEASURES)
        )
        yield fact_fields | gold.current(fact, "customer")


def foreign_key_violations(tables):
    for (batch_id, name, key), count in _build_gold_layer(tables).missing.items():
        if None not in key:
            yield {
                "batch_id": batch_id,
                "foreign_key": name,
                "key_value": key[0],
                "postal_code": key[1] if name == "city" else None,
                "row_count": count,
            }


def _run_pipeline(tables):
    gold, log = GoldLayer(), []

    def load_batch(batch_id, batch):
        if any(audit["verdict"] != "ok" for audit in delivery_file_audit(batch)):
            return "bronze"
        rows = _build_silver_rows(bronze_orders_load(batch), bronze_returns_load(batch))
        if rows is None:
            return "silver"
        for name in DIMENSIONS:
            if not gold.upsert(name, batch_id, rows):
                return name
        return "loaded" if gold.append(batch_id, rows) else "fact"

    for (batch_id,), files in sorted(
        group_by(tables["delivery_files"], "batch_id").items()
    ):
        entry = {
            "batch_id": batch_id,
            "outcome": load_batch(batch_id, {"delivery_files": files}),
        }
        row_counts = map(len, [*gold.members.values(), gold.facts])
        log.append(
            entry | dict(zip(["cities", "customers", "products", "facts"], row_counts))
        )
    return gold, log


def warehouse_load(tables):
    gold, _ = _run_pipeline(tables)
    for fact in gold.facts.values():
        row = select_columns(
            fact, *ORDER_LINE_KEY, "batch_id", *DATE_COLUMNS, "ship_mode"
        )
        for name in ("customer", "city", "product"):
            row |= gold.current(fact, name)
        yield row | select_columns(fact, *MEASURES)


def warehouse_backfill(tables):
    return warehouse_load(tables)


def warehouse_restart(tables):
    return _run_pipeline(tables)[1]


def sales_lines(tables):
    lines = {}
    for _, orders, returns in _iter_batches(tables):
        for rows in _get_latest_unreturned_rows(orders, returns):
            typed_row = _cast_row(rows[0])
            if (
                all(row == rows[0] for row in rows)
                and not _exceeds_max_length(_key(rows[0], ORDER_FIELDS))
                and all(
                    typed_row[name] is not None
                    for name in ORDER_FIELDS
                    if name not in NULLABLE_FIELDS
                )
                and all(2000 <= typed_row[name].year <= 2050 for name in DATE_COLUMNS)
            ):
                lines.setdefault(_key(typed_row, ORDER_LINE_KEY), typed_row)
    return list(lines.values())


def star_rebuild(tables):
    lines = sorted(
        sales_lines(tables),
        key=lambda line: _key(line, ("batch_id", "row_id", *ORDER_LINE_KEY)),
    )
    latest = {
        (name, _key(line, key)): line
        for line in lines
        for name, (key, _) in DIMENSIONS.items()
    }
    by_batch_and_name = sorted(
        lines, key=lambda line: _key(line, ("batch_id", "product_name"))
    )
    product_names = {
        line["product_id"]: line["product_name"] for line in by_batch_and_name
    }
    for line in lines:
        row = select_columns(line, *ORDER_LINE_KEY) | _build_date_keys(line)
        for name in ("customer", "city", "product"):
            key, attributes = DIMENSIONS[name]
            row |= select_columns(latest[name, _key(line, key)], *key, *attributes)
        yield row | {
            "product_name": product_names[line["product_id"]]
        } | select_columns(line, *MEASURES)


def natural_key_discovery(tables):
    for (batch_id,), rows in group_by(tables["order_rows"], "batch_id").items():
        for key, attributes in DIMENSIONS.values():
            columns = sorted(key + attributes)
            distinct_rows = [group[0] for group in group_by(rows, *columns).values()]
            for dependent in columns:
                candidates, determinants = [
                    name for name in columns if name != dependent
                ], []
                for subset in (
                    s for size in range(1, 5) for s in combinations(candidates, size)
                ):
                    groups = group_by(distinct_rows, *subset).values()
                    is_determinant = all(
                        len({r[dependent] for r in group} - {None}) < 2
                        for group in groups
                    )
                    if is_determinant and not any(
                        set(d) < set(subset) for d in determinants
                    ):
                        determinants.append(subset)
                        yield {
                            "batch_id": batch_id,
                            "determined": dependent,
                            "determinant": ",".join(subset),
                            "key_count": len(groups),
                        }


def text_variant_groups(tables):
    for name in (
        "order_id",
        "customer_id",
        "customer_name",
        "city",
        "product_id",
        "product_name",
    ):
        groups = {}
        for row in tables["order_rows"] + tables["return_rows"]:
            if row.get(name) is not None:
                groups.setdefault(row[name].rstrip(" ").lower(), Counter())[
                    row[name]
                ] += 1
        for normalized, counts in groups.items():
            if len(counts) > 1:
                yield {
                    "column_name": name,
                    "folded": normalized,
                    "spellings": len(counts),
                    "row_count": counts.total(),
                    "usual_spelling": min(
                        (-count, text) for text, count in counts.items()
                    )[1],
                }


def product_identity_groups(tables):
    rows = [row for row in tables["order_rows"] if row["product_id"] is not None]
    by_product = group_by(rows, "product_id")
    names = {
        key: _values(group, "product_name") for (key,), group in by_product.items()
    }
    components = {product: {product} for product in names}
    for (name,), group in group_by(rows, "product_name").items():
        if name is not None:
            merged = set().union(
                *(components[product] for product in {r["product_id"] for r in group})
            )
            components.update(dict.fromkeys(merged, merged))
    for product, component in components.items():
        yield {
            "product_id": product,
            "group_id": min(component),
            "group_size": len(component),
            "name_count": len(set().union(*(names[member] for member in component))),
        }


def find_frequent_itemsets(baskets_by_item, min_count):
    """Yield ``(items, count)`` for itemsets of size two or more in at least ``min_count`` baskets.

    ``baskets_by_item`` maps each item to the set of baskets that contain it.
    """

    def extend(prefix, candidates):
        candidates = [
            (item, baskets) for item, baskets in candidates if len(baskets) >= min_count
        ]
        for index, (item, baskets) in enumerate(candidates, start=1):
            if prefix:
                yield [*prefix, item], len(baskets)
            yield from extend(
                [*prefix, item], [(i, b & baskets) for i, b in candidates[index:]]
            )

    return extend([], sorted(baskets_by_item.items()))


def frequent_product_sets(tables):
    lines = sales_lines(tables)
    total_orders = len({line["order_id"] for line in lines})
    by_product = group_by(lines, "product_id")
    orders_by_product = {
        key: _values(group, "order_id") for (key,), group in by_product.items()
    }
    for items, count in find_frequent_itemsets(
        orders_by_product, max(3, total_orders / 2000)
    ):
        yield {
            "product_ids": ",".join(items),
            "set_size": len(items),
            "order_count": count,
            "support": count / total_orders,
        }
