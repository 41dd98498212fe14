"""Small edge-case tables for tests. All people, addresses and corrupt files are synthetic."""

import datetime
import io
import json
import random
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.warehouse import ORDER_FIELDS

NOON = datetime.datetime(2021, 1, 1, 12, tzinfo=datetime.UTC)

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_FILE_SCHEMA = {"file_id": _ID, "file_name": _TEXT, "content": _TEXT}
SCHEMAS = {
    "order_rows": {
        "batch_id": _ID,
        "received_at": _TIME,
        **dict.fromkeys(ORDER_FIELDS, _TEXT),
    },
    "return_rows": {
        "batch_id": _ID,
        "received_at": _TIME,
        "returned": _TEXT,
        "order_id": _TEXT,
    },
    "delivery_files": {"file_id": _ID, "batch_id": _ID, "kind": _TEXT, **_FILE_SCHEMA},
    "customer_files": _FILE_SCHEMA,
    "invoice_files": _FILE_SCHEMA,
    "json_files": _FILE_SCHEMA,
    "fasta_files": _FILE_SCHEMA,
    "genbank_files": _FILE_SCHEMA,
    "workbook_files": {**_FILE_SCHEMA, "content": pa.binary()},
    "api_responses": {
        "response_id": _ID,
        "url": _TEXT,
        "fetched_at": _TIME,
        "status_code": pa.int32(),
        "body": _TEXT,
    },
    "customer_registry": {
        "numero_cliente": _ID,
        **dict.fromkeys(
            ["nome", "cognome", "data_nascita", "regione_residenza"], _TEXT
        ),
    },
    "collection_docs": {"line_id": _ID, "collection_name": _TEXT, "body": _TEXT},
}

NAME_VARIANTS = ["Zoë", "Zoe\u0308", "ZOË", "Zoë ", " Zoë"]
NAMES = [*NAME_VARIANTS, "Lee", 'a;"b"', "two\r\nlines", "\uffee", "🌱" * 255]
MAX_AMOUNT = "99999999999999,9999"
VALID_AMOUNTS = [
    "10,5",
    "-3.2",
    " +7 ",
    "1,23455",
    "-0,00005",
    ",5",
    "5.",
    "0",
    "007",
    MAX_AMOUNT,
]
INVALID_AMOUNTS = [
    "1.234,56",
    "1e3",
    " ",
    "n/a",
    "١٢",
    "5\n",
    "\t5",
    "-",
    ",",
    "99999999999999,99995",
]
VALID_DATES = [
    "1/3/2021",
    "01/03/2021",
    "29/02/2020",
    "31/12/2021",
    "13/1/2022",
    "2/1/2022",
    "30/06/2022",
]
INVALID_DATES = ["31/02/2022", "2021-03-01", "1/1/21", " 1/1/2021", "1/1/0000"]
INVALID_DATES += ["03/25/2022", "1/1/2021\n"]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Any missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def make_order_row(
    batch_id: int, row_id, order_id, product_id="P1", **overrides
) -> dict:
    """Build an order row with valid defaults, then apply ``overrides``."""
    return {
        "batch_id": batch_id,
        "received_at": NOON,
        "row_id": None if row_id is None else str(row_id),
        "order_id": order_id,
        "order_date": "01/03/2021",
        "ship_date": "04/03/2021",
        "ship_mode": "Regular",
        "customer_id": "C1",
        "customer_name": "Zoë Bär",
        "segment": None,
        "country": "Freedonia",
        "city": "Salem",
        "state": "West",
        "postal_code": "01103",
        "region": "Coast",
        "product_id": product_id,
        "category": "Office",
        "sub_category": "Desks",
        "product_name": "Desk",
        "sales": "10,5",
        "quantity": "1",
        "discount": "0",
        "profit": "2",
        **overrides,
    }


def make_return_row(batch_id: int, order_id, returned="Yes") -> dict:
    return {
        "batch_id": batch_id,
        "received_at": NOON,
        "returned": returned,
        "order_id": order_id,
    }


def format_csv(records, line_end="\n", quote_all=False) -> str:
    def format_field(text):
        text = text or ""
        skip_quoting = (
            not quote_all and not text.startswith('"') and not set(text) & set(";\r\n")
        )
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    return "".join(";".join(map(format_field, record)) + line_end for record in records)


def format_orders_csv(rows: list[dict], **csv_options) -> str:
    records = [[row[name] for name in ORDER_FIELDS] for row in rows]
    return format_csv([ORDER_FIELDS, *records], **csv_options)


def files(contents) -> list[dict]:
    return [
        {"file_id": file_id, "file_name": f"file_{file_id}", "content": content}
        for file_id, content in enumerate(contents, start=1)
    ]


def workbook(
    sheets: dict[str, list[list]], parts: dict[str, str] | None = None
) -> bytes:
    """Build an XLSX file. Each cell is a value, ``None``, or a raw ``(attributes, xml)`` pair."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []

    def render_cell(row_number, col_index, value):
        if isinstance(value, str) and row_number % 2:
            value = (
                ' t="inlineStr"',
                f'<is><t xml:space="preserve">{escape(value)}</t></is>',
            )
        elif isinstance(value, str):
            runs = "".join(
                f"<r><t>{escape(run)}</t></r>" for run in (value[:1], value[1:])
            )
            shared_strings.append(f"<si>{runs}</si>")
            value = ' t="s"', f"<v>{len(shared_strings) - 1}</v>"
        elif isinstance(value, datetime.date):
            value = ' s="1"', f"<v>{(value - datetime.date(1899, 12, 30)).days}.75</v>"
        elif not isinstance(value, tuple):
            value = "", f"<v>{value}</v>"
        return (
            f'<c r="{chr(ord("A") + col_index)}{row_number}"{value[0]}>{value[1]}</c>'
        )

    def render_sheet(rows):
        markup = "".join(
            f'<row r="{row_number}">'
            + "".join(
                render_cell(row_number, col_index, value)
                for col_index, value in enumerate(row)
                if value is not None
            )
            + "</row>"
            for row_number, row in enumerate(rows, start=1)
        )
        return f"<worksheet {main_xmlns}><sheetData>{markup}</sheetData></worksheet>"

    def render_relationships(targets):
        markup = "".join(
            f'<Relationship Id="rId{index}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{markup}</Relationships>'

    # Number the worksheet files in reverse sheet order.
    sheet_paths = [
        f"worksheets/sheet{number}.xml" for number in range(len(sheets), 0, -1)
    ]
    sheet_entries = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{9 - index}" r:id="rId{index}"/>'
        for index, name in enumerate(sheets)
    )
    extra_rels = [("sharedStrings", "sharedStrings.xml"), ("styles", "styles.xml")]
    styles_xml = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
    workbook_xml = f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheet_entries}</sheets></workbook>'
    contents = {
        **{
            f"xl/{path}": render_sheet(rows)
            for path, rows in zip(sheet_paths, sheets.values())
        },
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": render_relationships(
            [("worksheet", path) for path in sheet_paths] + extra_rels
        ),
        "xl/workbook.xml": workbook_xml,
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
        "xl/styles.xml": f"<styleSheet {main_xmlns}>{styles_xml}</styleSheet>",
        **(parts or {}),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, markup in contents.items():
            archive.writestr(name, markup)
    return buffer.getvalue()


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all twelve tables with low cardinality, so keys collide and every rule is exercised."""
    chance = random.Random(seed)
    orders, returns = _generate_order_history(chance)
    return {
        "order_rows": chance.sample(orders, len(orders)),
        "return_rows": returns,
        "delivery_files": _generate_delivery_files(
            chance, *_generate_order_history(chance)
        ),
        "customer_files": files(_generate_customer_file(chance) for _ in range(60)),
        "invoice_files": files(_generate_invoice_file(chance) for _ in range(60)),
        "json_files": files(_generate_json_file(chance) for _ in range(40)),
        "fasta_files": files(
            _generate_fuzz_text(chance, _FASTA_FRAGMENTS, 30) for _ in range(40)
        ),
        "genbank_files": files(
            _generate_fuzz_text(chance, _GENBANK_FRAGMENTS, 40) for _ in range(60)
        ),
        "workbook_files": files(_generate_workbook_file(chance) for _ in range(20)),
        "api_responses": [
            _generate_api_response(chance, response_id) for response_id in range(120)
        ],
        "customer_registry": [
            _generate_registered_customer(chance, customer_id)
            for customer_id in range(-1, 6)
        ],
        "collection_docs": [
            _generate_document_line(chance, index) for index in range(400)
        ],
    }


def _generate_order_history(chance: random.Random) -> tuple[list[dict], list[dict]]:
    """Generate order and return batches, injecting one data quality defect into about half."""
    defects = [
        {"sales": chance.choice(INVALID_AMOUNTS)},
        {"ship_date": chance.choice(INVALID_DATES)},
        {"order_id": None, "product_id": None, "row_id": None},
        {"profit": "1" + " " * 255},
        {"row_id": " +8"},
        {"segment": "another"},
        {"postal_code": None},
        {"state": "another", "customer_id": "C-new"},
        {"category": None, "product_id": "P-new"},
        {"sub_category": "another"},
        {"order_date": "31/12/1999"},
        {"ship_date": "1/1/0001"},
        "identical",
        "tied",
        "replay",
        "replay",
        "replay",
    ]
    batch_defects = [None, *chance.sample(defects + [None] * 9, len(defects) + 9)]
    orders, returns = [], []
    for batch_id, defect in zip(
        [*range(-2, len(batch_defects) - 3), 2**40], batch_defects
    ):
        rows = _generate_valid_batch(chance, batch_id)
        extra_row = rows[0] | {"row_id": "900", "order_id": f"O{batch_id}-extra"}
        if defect == "identical":
            rows += [extra_row, extra_row]
        elif defect == "tied":
            swapped_fields = [
                {"state": None, "region": "West"},
                {"state": "West", "region": None},
            ]
            rows += [extra_row | overrides for overrides in swapped_fields * 2]
        elif defect == "replay":
            recent_keys = {(row["order_id"], row["product_id"]) for row in orders[-40:]}
            matching_keys = [
                key
                for key in recent_keys
                if key[0] and key[1] == extra_row["product_id"]
            ]
            rows += [
                extra_row | {"order_id": order_id}
                for order_id, _ in sorted(matching_keys)[-1:]
            ]
        elif defect:
            rows.append(extra_row | defect)
        invalid_fields = {
            "sales": chance.choice(INVALID_AMOUNTS),
            "order_date": chance.choice(INVALID_DATES),
        }
        rows += [
            rows[1] | invalid_fields | {"row_id": row_id} for row_id in ("10", None, "")
        ]
        rows += [
            rows[2] | invalid_fields | {"order_id": f"R{batch_id}", "city": "x" * 256}
        ] * 2
        orders += rows
        candidate_ids = [
            chance.choice(orders)["order_id"],
            f"O{batch_id + 1}-0",
            f"o{batch_id}-1",
            None,
        ]
        for order_id in [f"R{batch_id}", *chance.choices(candidate_ids, k=3)]:
            returns.append(
                make_return_row(batch_id, order_id, chance.choice(["Yes", "No", None]))
            )
    return orders, [*returns, make_return_row(2**41, orders[0]["order_id"], "y" * 300)]


def _generate_valid_batch(chance: random.Random, batch_id: int) -> list[dict]:
    choice = chance.choice
    entity_ids = range(6 + min(batch_id, 30) // 2)
    customers = [
        dict(
            customer_id=f"C{n}",
            customer_name=choice(NAMES[: 2 + n]),
            segment=choice(["A", None]),
        )
        for n in entity_ids
    ]
    cities = [
        dict(
            city=["Salem", "salem"][n % 2],
            postal_code=f"0{n // 2}",
            region=choice(["Coast", None]),
        )
        for n in entity_ids
    ]
    categories = ["Office", "Office", "Home"]
    products = [
        dict(product_id=f"P{n}", category=choice(categories)) for n in entity_ids
    ]
    rows = []
    for order_index in range(5):
        for product in chance.sample(products, chance.randint(1, 4)):
            product_name = (
                f"Desk {(int(product['product_id'][1:]) + chance.randint(0, 1)) % 7}"
            )
            overrides = {
                "order_date": choice(VALID_DATES),
                "ship_date": choice([*VALID_DATES, "31/12/2050", "1/1/2000"]),
                "ship_mode": choice(["Regular", None, ""]),
                "product_name": (
                    product_name if len(product["product_id"]) == 2 else choice(NAMES)
                ),
                "sales": choice(VALID_AMOUNTS),
                "profit": choice(VALID_AMOUNTS),
                **choice(customers),
                **choice(cities),
                **product,
            }
            rows.append(
                make_order_row(
                    batch_id, len(rows) + 8, f"O{batch_id}-{order_index}", **overrides
                )
            )
    return rows


def _generate_delivery_files(
    chance: random.Random, orders: list[dict], returns: list[dict]
) -> list[dict]:
    deliveries = []
    for batch_id in sorted({row["batch_id"] for row in returns}):
        rows = [
            row | {"city": row["city"][:255]}
            for row in orders
            if row["batch_id"] == batch_id
        ]
        for file_rows in (rows[::2], rows[1::2], []):
            line_end = chance.choice(["\n", "\r\n", "\n\r\n"])
            text = format_orders_csv(
                file_rows, line_end=line_end, quote_all=chance.random() < 0.3
            )
            deliveries.append(
                (batch_id, "orders", chance.choice(["", "\ufeff"]) + text)
            )
        return_records = [
            [r["returned"], r["order_id"]] for r in returns if r["batch_id"] == batch_id
        ]
        deliveries.append(
            (batch_id, "returns", format_csv([["header"], *return_records]))
        )
        deliveries.append((batch_id, "notes", '"'))
    deliveries += [
        (100, "returns", _generate_fuzz_text(chance, _CSV_FRAGMENTS, 9))
        for _ in range(300)
    ]
    deliveries += [(101, "orders", ""), (102, "notes", "x")]
    return [
        dict(
            file_id=file_id,
            batch_id=batch_id,
            kind=kind,
            file_name="file",
            content=text,
        )
        for file_id, (batch_id, kind, text) in enumerate(deliveries)
    ]


_CSV_FRAGMENTS = [
    *["a", "é", ";", ";", '"', '""', '"a;\n"'],
    *["\n", "\n", "\r\n", "\r", " ", "\ufeff", "\u2028"],
]
_FASTA_FRAGMENTS = [
    *[">", ">A1.2", ">A2", ".", "1", " ", "\t"],
    *["\n", "\n", "\r\n", "ACGT", "gcn", "é", "\x85"],
]
_GENBANK_FRAGMENTS = [
    *[
        "\nLOCUS x",
        "LOCUS",
        "\n//\n",
        "\n//\r\n",
        "\n//",
        "\nACCESSION",
        "\nACCESSION  A1 A9",
    ],
    *["\nDEFINITION", "\nDEFINITION  a b..", "\n   wrapped. ", "\n ", "\n"],
    *[" A2", "\t", "\u2028", "é" * 90],
]
_JSON_VALUES = [
    *[
        "1",
        "2",
        "-0",
        "66",
        "65",
        "65.5",
        "2.0",
        "1e2",
        "0.00005",
        "9223372036854775808",
    ],
    *["true", "null"],
    *['"1"', '"Zoë"', '"\\ud83c\\udf31\\n"', '""'],
    *["[]", '["a", 1, null, ["b"], "a"]', "{}", '{"a": 1, "a": {}}'],
]
_TIMESTAMPS = [
    *[
        "2020-03-01T08:00:00Z",
        "2020-03-01T09:00:00.1+01:00",
        "2020-03-01T08:00:00.100999Z",
    ],
    *[
        "2020-03-01T08:00:00.001Z",
        "2020-03-01T00:30:00+02:00",
        "1969-12-31T23:59:59.9999Z",
    ],
    *["2020-03-01T08:00:00", "2020-03-01T08:00Z", "2020-02-30T08:00:00Z"],
]


def _generate_fuzz_text(
    chance: random.Random, fragments: list[str], max_fragments: int
) -> str:
    return "".join(chance.choices(fragments, k=chance.randint(0, max_fragments)))


def _choose_weighted(chance: random.Random, usual: list, rare: list):
    return chance.choice(rare if chance.random() < 0.02 else usual)


def _generate_customer_file(chance: random.Random) -> str:
    birth_dates = [
        *VALID_DATES,
        "03/25/1980",
        "1980-03-01",
        "1980-03-01T23:59:59",
        "0001-01-01 00:00:00",
        None,
    ]
    column_choices = {
        "NumeroCliente": (
            ["1", " 2", "+3", "-1", "007", None],
            ["1,0", "C1", "1" * 19],
        ),
        "DataNascita": (birth_dates, ["1980-03-01 24:00:00", "1980-3-1", "31/31/1980"]),
        "Credito": (VALID_AMOUNTS, INVALID_AMOUNTS),
        "Note": ([None], ["x"]),
    }
    column_names = [
        "NumeroCliente",
        "Nome",
        "Nome",
        "Cognome",
        "DataNascita",
        "Regione",
    ]
    column_names += ["Credito", "Note", None]
    header = chance.sample(column_names, chance.choice([9, 9, 8]))
    records = [
        [
            _choose_weighted(chance, *column_choices.get(name, (NAMES, [None])))
            for name in [*header, "surplus"]
        ]
        for _ in range(chance.choice([0, 1, 3, 14]))
    ]
    text = format_csv(
        [header, *[record[: chance.randint(1, 14)] for record in records]]
    )
    return chance.choice([text] * 8 + ["", text + '"open'])


def _generate_invoice_file(chance: random.Random) -> str:
    integer_choices = (
        ["1", "2", "3", " 4", "-1", "12", None, "<NA>"],
        ["1,5", " <NA>"],
    )
    column_choices = [
        integer_choices,
        (["A", "<NA>", None], ["1,5"]),
        ([*VALID_AMOUNTS, None], INVALID_AMOUNTS),
        (["22", "-22,9", "0,99995", "5.5", None], ["x"]),
        integer_choices,
        (["Salem, centro", "a;b"], [None]),
        ([*VALID_DATES, "3/3/2021", None], INVALID_DATES),
        (["5"] * 9 + ["-07", "<NA>"], [None]),
        (["surplus"], [None]),
    ]
    record_count = chance.randint(0, 6)
    records = [
        [_choose_weighted(chance, *choices) for choices in column_choices]
        for _ in range(record_count)
    ]
    text = format_csv(
        record[: _choose_weighted(chance, [8] * 9 + [3], [9])] for record in records
    )
    return text + _choose_weighted(
        chance, ["", f"{chance.randint(20, 40)};A;10,5"], ['"a"b']
    )


def _generate_json_object(chance: random.Random, usual: dict) -> str:
    """Generate a JSON object that may have missing or duplicate keys and values of any type."""

    def generate_value(choices):
        if chance.random() < 0.15:
            return chance.choice(_JSON_VALUES)
        is_nested = isinstance(choices, dict)
        return (
            _generate_json_object(chance, choices)
            if is_nested
            else chance.choice(choices)
        )

    keys = [key for key in usual for _ in range(chance.choice([1] * 10 + [0, 2]))]
    chance.shuffle(keys)
    return (
        "{"
        + ",\n".join(f"{json.dumps(key)}: {generate_value(usual[key])}" for key in keys)
        + "}"
    )


def _maybe_corrupt_json(chance: random.Random, text: str) -> str:
    corrupt_variants = [
        text[:-1],
        text + " x",
        text + "]",
        f"{text},{text}",
        text.replace('"', "'"),
    ]
    corrupt_variants += ["", "[NaN]", "5"]
    if chance.random() < 0.2:
        return chance.choice(corrupt_variants)
    return chance.choice(["", "\n "]) + text + " "


def _generate_json_array(chance: random.Random, usual: dict) -> str:
    items = [_generate_json_object(chance, usual) for _ in range(chance.randint(0, 4))]
    items += chance.sample(_JSON_VALUES, chance.randint(0, 2))
    return "[" + ",".join(chance.sample(items, len(items))) + "]"


def _generate_json_file(chance: random.Random) -> str:
    names = [json.dumps(name) for name in NAMES]
    customer_template = {
        "NumeroCliente": ["1", "2", "3", "8"],
        **dict.fromkeys(["Nome", "nome", "Cognome", "", "Residenza.Regione"], names),
        "DataNascita": ['"1980-03-01"'],
        "Residenza": {
            "Regione": names,
            "Indirizzo": {"Comune": names, "Cap": ['"00100"']},
        },
        "Email": ['["a@posta.example"]', '["b", 2, null]'],
        "deep": ['{"a":' * 9 + '{"": 1.0, "b": null}' + "}" * 9],
    }
    return _maybe_corrupt_json(chance, _generate_json_array(chance, customer_template))


def _generate_api_response(chance: random.Random, response_id: int) -> dict:
    repo_template = {
        "name": ['"a"', '"A"', '"b"'],
        "html_url": ['"own"'],
        "owner": {"html_url": ['"one"', '"two"']},
        "description": ['"x"', '"y"', "null"],
        "topics": ['["t", "t"]', '["u", 5]', "[]"],
    }
    body = _maybe_corrupt_json(
        chance,
        chance.choice([_generate_json_object, _generate_json_array])(
            chance, repo_template
        ),
    )
    return {
        "response_id": response_id,
        "url": "https://api.code.example/repos",
        "fetched_at": NOON + datetime.timedelta(hours=chance.randint(0, 3)),
        "status_code": chance.choice([200] * 8 + [201, 404, None]),
        "body": _choose_weighted(chance, [body], [None]),
    }


def _generate_document_line(chance: random.Random, index: int) -> dict:
    date_template = {"$date": [json.dumps(text) for text in _TIMESTAMPS]}
    document_template = {
        "_id": {"$oid": [f'"{letter}{n}"' for letter in "aA" for n in range(12)]},
        "id_cliente": ["1", "2", "3", str(index)],
        "id_fattura": ["7"],
        "nome": ['"Zoë"'],
        "categoria": ['"pasti"', '"Pasti"'],
        "importo": ["65", "65.01", "100", "1.00005", "-2.5"],
        "data_fattura": date_template,
        "data_spesa": date_template,
    }
    return {
        "line_id": index * 7 % 400,
        "collection_name": chance.choice(
            ["clienti", "fatture", "spese", "spese", "Spese"]
        ),
        "body": _maybe_corrupt_json(
            chance, _generate_json_object(chance, document_template)
        ),
    }


def _generate_registered_customer(chance: random.Random, customer_id: int) -> dict:
    return {
        "numero_cliente": customer_id,
        "nome": chance.choice([*NAMES, None]),
        "cognome": chance.choice([*NAMES, None]),
        "data_nascita": chance.choice(["1980-03-01", "1980-02-30", "01/03/1980", None]),
        "regione_residenza": ["Lombardia", "Lombardia ", "LOMBARDIA", None][
            customer_id % 4
        ],
    }


def _generate_workbook_file(chance: random.Random) -> bytes:
    cells = [
        *[
            None,
            None,
            1,
            2,
            25,
            30,
            10.5,
            1.00005,
            -3,
            2.0**63,
            "text",
            " a & <b> ",
            "7",
        ],
        datetime.date(2021, 3, 1),
        ("", "<f>1+1</f><v>2</v>"),
        ("", "<f>1+1</f>"),
        (' t="str"', "<f>A1</f><v>result</v>"),
        (' t="b"', "<v>1</v>"),
        (' t="e"', "<v>#N/A</v>"),
    ]
    sheet_names = chance.sample(
        ["Tabelle1", "tabelle1 ", "Note & varie", "a.b"], chance.randint(1, 4)
    )
    content = workbook(
        {
            name: [
                chance.choices(cells, k=chance.randint(0, 8))
                for _ in range(chance.randint(0, 7))
            ]
            for name in sheet_names
        }
    )
    return chance.choice([content] * 8 + [content[:-40], b""])
