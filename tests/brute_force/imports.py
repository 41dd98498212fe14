"""Record-by-record reference implementations of the back-office imports and downstream jobs."""

import datetime
import html
import io
import re
import zipfile
from collections import Counter, defaultdict

from tests.brute_force.formats import (
    csv_records,
    day_first,
    decimal,
    default_date,
    field,
    round_to_four_places,
    group_by,
    parse_timestamp,
    iso_date,
    get_typed_value,
    parse_json,
    select_columns,
    texts,
    whole,
)

CUSTOMER_HEADERS = {
    "numero_cliente": "NumeroCliente",
    "nome": "Nome",
    "data_nascita": "DataNascita",
    "regione": "Regione",
}
INVOICE_PARSERS = {
    "numero_fattura": whole,
    "tipologia": str,
    "importo": decimal,
    "iva": decimal,
    "id_cliente": whole,
    "residenza_cliente": str,
    "data_fattura": day_first,
    "numero_fornitore": whole,
}
JSON_TYPE_NAMES = {
    str: "text",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "list",
}


def _converted(rows, parsers):
    """Cast the rows' string values, or return no rows if any non-null value fails to parse."""
    typed_rows = [
        row
        | {
            name: parse(row[name])
            for name, parse in parsers.items()
            if row[name] is not None
        }
        for row in rows
    ]
    has_cast_failure = any(
        typed_row[name] is None and raw_row[name] is not None
        for raw_row, typed_row in zip(rows, typed_rows)
        for name in parsers
    )
    return [] if has_cast_failure else typed_rows


def _parse_customer_csv(file):
    header, *data = csv_records(file["content"]) or [[]]
    indices = {
        n: header.index(h) if h in header else None for n, h in CUSTOMER_HEADERS.items()
    }
    return header, [
        {name: field(record, i) for name, i in indices.items()} for record in data
    ]


def customer_csv_import(tables):
    for file in tables["customer_files"]:
        header, rows = _parse_customer_csv(file)
        if set(CUSTOMER_HEADERS.values()) <= set(header):
            for row in _converted(
                rows, {"numero_cliente": whole, "data_nascita": default_date}
            ):
                yield {
                    "file_id": file["file_id"],
                    **select_columns(row, "numero_cliente", "nome", "data_nascita"),
                    "birth_year": row["data_nascita"] and row["data_nascita"].year,
                    "regione": row["regione"],
                }


def customer_file_preview(tables):
    for file in tables["customer_files"]:
        for record_no, row in enumerate(_parse_customer_csv(file)[1][:10], start=1):
            yield {"file_id": file["file_id"], "record_no": record_no, **row}


def csv_column_types(tables):
    for file in tables["customer_files"]:
        header, *data = csv_records(file["content"]) or [[]]
        for index, name in enumerate(header):
            values = [
                record[index] for record in data if field(record, index) is not None
            ]
            type_checks = {
                "empty": not values,
                "whole": None not in map(whole, values),
                "decimal": None not in map(decimal, values),
                "text": True,
            }
            yield {
                "file_id": file["file_id"],
                "column_no": index + 1,
                "column_name": name,
                "inferred_type": next(
                    dtype for dtype, matches in type_checks.items() if matches
                ),
                "row_count": len(data),
                "filled": len(values),
            }


def invoice_csv_import(tables):
    for file in tables["invoice_files"]:
        records = csv_records(file["content"]) or []
        if all(len(record) <= 8 for record in records):
            cleaned = [
                [None if text == "<NA>" else text for text in record]
                for record in records
            ]
            padded = [record + [None] * 8 for record in cleaned]
            for row in _converted(
                [dict(zip(INVOICE_PARSERS, r)) for r in padded], INVOICE_PARSERS
            ):
                yield {"file_id": file["file_id"], **row, "iva": int(row["iva"] or 0)}


def invoice_date_misreads(tables):
    records = [
        r
        for file in tables["invoice_files"]
        for r in csv_records(file["content"]) or []
    ]
    for text, count in Counter(field(record, 6) for record in records).items():
        if day_first(text) != default_date(text):
            parsed_dates = {
                "day_first": day_first(text),
                "default_date": default_date(text),
            }
            yield {"date_text": text, **parsed_dates, "record_count": count}


def invoice_null_conversions(tables):
    for rows in group_by(invoice_csv_import(tables), "file_id").values():
        all_have_supplier = all(row["numero_fornitore"] is not None for row in rows)
        for row in rows:
            supplier_no = row["numero_fornitore"]
            yield select_columns(row, "file_id", "numero_fattura") | {
                "supplier_strict": supplier_no if all_have_supplier else None,
                "supplier_filled": supplier_no or 0,
                "supplier_text": "<NA>" if supplier_no is None else str(supplier_no),
                "supplier_restored": None if supplier_no is None else str(supplier_no),
            }


def invoice_totals_by_region(tables):
    registry = tables["customer_registry"]
    regions = {row["numero_cliente"]: row["regione_residenza"] for row in registry}
    groups = defaultdict(list)
    for row in invoice_csv_import(tables):
        year = row["data_fattura"] and row["data_fattura"].year
        groups[
            row["id_cliente"] in regions, regions.get(row["id_cliente"]), year
        ].append(row)
    for key, rows in groups.items():
        yield dict(zip(["known_customer", "regione", "invoice_year"], key)) | {
            "invoice_count": len(rows),
            "customer_count": len({row["id_cliente"] for row in rows} - {None}),
            "amount": round_to_four_places(sum(row["importo"] or 0 for row in rows)),
            "tax": round_to_four_places(
                sum((row["importo"] or 0) * row["iva"] for row in rows) / 100
            ),
        }


def _enumerate_objects(elements):
    return [
        (number, item)
        for number, item in enumerate(elements, start=1)
        if type(item) is dict
    ]


def _iter_json_records(tables):
    for file in tables["json_files"]:
        for record_no, record in _enumerate_objects(
            get_typed_value(parse_json(file["content"]), list) or []
        ):
            yield {"file_id": file["file_id"], "record_no": record_no}, record


def _extract_customer_fields(record):
    return {
        "numero_cliente": get_typed_value(record, int, "NumeroCliente"),
        "nome": get_typed_value(record, str, "Nome"),
        "cognome": get_typed_value(record, str, "Cognome"),
        "data_nascita": get_typed_value(record, str, "DataNascita"),
    }


def json_customers_import(tables):
    for record_key, record in _iter_json_records(tables):
        residence = get_typed_value(record, dict, "Residenza")
        address = get_typed_value(residence, dict, "Indirizzo")
        if address is not None:
            address = {
                "comune": get_typed_value(address, str, "Comune"),
                "cap": get_typed_value(address, str, "Cap"),
            }
        if residence is not None:
            residence = {
                "regione": get_typed_value(residence, str, "Regione"),
                "indirizzo": address,
            }
        yield record_key | _extract_customer_fields(record) | {
            "residenza": residence,
            "email": texts(record, "Email"),
        }


def json_customers_flatten(tables):
    for record_key, record in _iter_json_records(tables):
        yield record_key | _extract_customer_fields(record) | {
            "residenza_regione": get_typed_value(record, str, "Residenza", "Regione"),
            "residenza_indirizzo_comune": get_typed_value(
                record, str, "Residenza", "Indirizzo", "Comune"
            ),
            "residenza_indirizzo_cap": get_typed_value(
                record, str, "Residenza", "Indirizzo", "Cap"
            ),
            "email": texts(record, "Email"),
        }


def json_path_profile(tables):
    occurrences = defaultdict(list)

    def visit(value, keys, file_id):
        if type(value) is dict:
            for key, child in value.items():
                visit(child, [*keys, key], file_id)
        else:
            occurrences[
                ".".join(keys), JSON_TYPE_NAMES.get(type(value), "null")
            ].append(file_id)

    for record_key, record in _iter_json_records(tables):
        visit(record, [], record_key["file_id"])
    for (path, json_type), file_ids in occurrences.items():
        counts = {"value_count": len(file_ids), "file_count": len(set(file_ids))}
        yield {"path": path, "value_kind": json_type, **counts}


def _parse_sheets(content):
    """Parse an XLSX workbook into ``{sheet name: {(row, column): value}}``.

    Only the simple markup used by the test files is supported.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
        workbook_xml = parts["xl/workbook.xml"]
    except (zipfile.BadZipFile, KeyError):
        return {}

    def extract_text(markup):
        return html.unescape("".join(re.findall("<t(?: [^>]*)?>([^<]*)</t>", markup)))

    shared_strings = [
        extract_text(xml) for xml in parts["xl/sharedStrings.xml"].split("<si>")[1:]
    ]
    rels_xml = parts["xl/_rels/workbook.xml.rels"]
    targets = dict(re.findall(r'Id="(\w+)"[^>]*Target="([^"]+)"', rels_xml))
    sheets = {}
    for name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', workbook_xml
    ):
        cells = sheets[html.unescape(name)] = {}
        pattern = r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>'
        for letter, row, attrs, body in re.findall(
            pattern, parts[f"xl/{targets[rel_id]}"], re.S
        ):
            raw_value = "".join(re.findall("<v>([^<]*)</v>", body))
            parsers = {
                "": float,
                's="1"': lambda v: datetime.date(1899, 12, 30)
                + datetime.timedelta(int(float(v))),
                't="s"': lambda v: shared_strings[int(v)],
                't="str"': html.unescape,
            }
            position = int(row), ord(letter) - ord("A") + 1
            if "inlineStr" in attrs:
                cells[position] = extract_text(body)
            elif raw_value and attrs.strip() in parsers:
                cells[position] = parsers[attrs.strip()](raw_value)
    return sheets


def workbook_sheets_import(tables):
    for file in tables["workbook_files"]:
        for name, cells in _parse_sheets(file["content"]).items():
            for (row_no, column_no), value in cells.items():
                if row_no > 1:
                    yield {
                        "file_id": file["file_id"],
                        "sheet_name": name,
                        "row_no": row_no,
                        "column_no": column_no,
                        "header": get_typed_value(cells.get((1, column_no)), str),
                        "text_value": get_typed_value(value, str),
                        "number_value": get_typed_value(value, float),
                        "date_value": get_typed_value(value, datetime.date),
                    }


def workbook_sheet_counts(tables):
    for file in tables["workbook_files"]:
        for sheet_no, (name, cells) in enumerate(
            _parse_sheets(file["content"]).items(), start=1
        ):
            row_count = len({row_no for row_no, _ in cells} - {1})
            yield select_columns(file, "file_id") | {
                "sheet_no": sheet_no,
                "sheet_name": name,
                "data_rows": row_count,
            }


def workbook_detail_import(tables):
    for file in tables["workbook_files"]:
        cells = _parse_sheets(file["content"]).get("Tabelle1", {})
        for row_no in {
            row for row, column in cells if row > 1 and column in (1, 2, 3, 4, 6)
        }:
            number = get_typed_value(cells.get((row_no, 1)), float)
            is_int64 = (
                number is not None
                and number.is_integer()
                and -(2**63) <= number < 2**63
            )
            yield {
                "file_id": file["file_id"],
                "row_no": row_no,
                "numero_fattura": int(number) if is_int64 else None,
                "data_riga": get_typed_value(cells.get((row_no, 2)), datetime.date),
                "articolo": get_typed_value(cells.get((row_no, 3)), str),
                "quantita": get_typed_value(cells.get((row_no, 4)), float),
                "importo": get_typed_value(cells.get((row_no, 6)), float),
            }


def invoice_detail_reconciliation(tables):
    invoices = group_by(invoice_csv_import(tables), "numero_fattura")
    for key, lines in group_by(
        workbook_detail_import(tables), "numero_fattura"
    ).items():
        detail_amount = sum(
            round_to_four_places(line["importo"] or 0) for line in lines
        )
        amounts = {row["importo"] for row in invoices[key]} - {None}
        invoice_amount = min(amounts) if len(amounts) == 1 else None
        checks = {
            "no_invoice": not invoices[key],
            "no_amount": invoice_amount is None,
            "equal": detail_amount == invoice_amount,
        }
        if key != (None,):
            yield {
                "numero_fattura": key[0],
                "line_count": len(lines),
                "detail_amount": detail_amount,
                "invoice_amount": invoice_amount,
                "status": next(
                    (name for name, matches in checks.items() if matches), "different"
                ),
            }


def _iter_fasta_records(tables):
    for file in tables["fasta_files"]:
        records = re.findall(">([^>]*)", file["content"].replace("\r", ""))
        for record_no, record in enumerate(records, start=1):
            header, *lines = record.split("\n")
            accessid, separator, title = header.partition(" ")
            key = {
                "file_id": file["file_id"],
                "record_no": record_no,
                "accessid": accessid,
            }
            yield key, title if separator else None, lines


def fasta_import(tables):
    return [
        key | {"sequenza": field(lines, 0)}
        for key, _, lines in _iter_fasta_records(tables)
    ]


def fasta_full_sequences(tables):
    for key, title, lines in _iter_fasta_records(tables):
        sequence, length = (
            ("".join(lines), sum(map(len, lines))) if lines else (None, None)
        )
        yield key | {"title": title, "sequenza": sequence, "sequence_length": length}


def _parse_genbank_fields(lines):
    accession = description = None
    for index, line in reversed(list(enumerate(lines))):
        if line.startswith("ACCESSION"):
            accession = next(
                filter(None, line.removeprefix("ACCESSION").split(" ")), None
            )
        if line.startswith("DEFINITION"):
            parts = [line.removeprefix("DEFINITION")]
            while lines[index + len(parts)].startswith(" "):
                parts.append(lines[index + len(parts)])
            description = " ".join(part.strip(" ") for part in parts).removesuffix(".")
    return {
        "accession": accession,
        "description": description,
        "preview": "\n".join(lines)[:300],
    }


def genbank_import(tables):
    for file in tables["genbank_files"]:
        record_no, lines = 0, []
        for line in file["content"].replace("\r", "").split("\n"):
            if lines or line.startswith("LOCUS"):
                lines.append(line)
            if lines and line == "//":
                record_no += 1
                yield {
                    "file_id": file["file_id"],
                    "record_no": record_no,
                    **_parse_genbank_fields(lines),
                }
                lines = []


def sequence_catalog(tables):
    annotations = group_by(genbank_import(tables), "accession")
    for record in fasta_full_sequences(tables):
        accession = re.sub(r"\.[0-9]+\Z", "", record["accessid"])
        bases = [base for base in record["sequenza"] or "" if base in "ACGTacgt"]
        matches = sorted(
            annotations[(accession,)], key=lambda r: (r["file_id"], r["record_no"])
        )
        yield select_columns(record, "file_id", "record_no") | {
            "accession": accession,
            "sequence_length": record["sequence_length"],
            "gc_share": (
                sum(base in "GCgc" for base in bases) / len(bases) if bases else None
            ),
            "genbank_records": len(matches),
            "description": matches[-1]["description"] if matches else None,
        }


def api_repositories_import(tables):
    for response in tables["api_responses"]:
        body = parse_json(response["body"]) if response["status_code"] == 200 else None
        for item_no, item in _enumerate_objects(body if type(body) is list else [body]):
            yield {
                "response_id": response["response_id"],
                "item_no": item_no,
                "name": get_typed_value(item, str, "name"),
                "owner_url": get_typed_value(item, str, "owner", "html_url"),
                "description": get_typed_value(item, str, "description"),
                "topics": texts(item, "topics"),
            }


def api_repository_topics(tables):
    for row in api_repositories_import(tables):
        for topic_no, topic in enumerate(row["topics"] or [], start=1):
            topic_key = select_columns(row, "response_id", "item_no") | {
                "topic_no": topic_no
            }
            yield topic_key | select_columns(row, "name", "owner_url") | {
                "topic": topic
            }


def repository_snapshot_upsert(tables):
    times = {row["response_id"]: row["fetched_at"] for row in tables["api_responses"]}
    for key, rows in group_by(
        api_repositories_import(tables), "owner_url", "name"
    ).items():
        rows.sort(
            key=lambda row: (
                times[row["response_id"]],
                row["response_id"],
                row["item_no"],
            )
        )
        if None not in key:
            yield select_columns(
                rows[-1], "owner_url", "name", "description", "topics"
            ) | {
                "first_fetched_at": times[rows[0]["response_id"]],
                "last_fetched_at": times[rows[-1]["response_id"]],
                "sightings": len(rows),
            }


def _parse_document_lines(tables):
    date_fields = {"clienti": None, "fatture": "data_fattura", "spese": "data_spesa"}
    for line in sorted(tables["collection_docs"], key=lambda line: line["line_id"]):
        body = parse_json(line["body"])
        if (
            line["collection_name"] in date_fields
            and get_typed_value(body, str, "_id", "$oid") is not None
        ):
            yield {
                "collection_name": line["collection_name"],
                "object_id": body["_id"]["$oid"],
                "line_id": line["line_id"],
                "id_cliente": get_typed_value(body, int, "id_cliente"),
                "id_fattura": get_typed_value(body, int, "id_fattura"),
                "nome": get_typed_value(body, str, "nome"),
                "categoria": get_typed_value(body, str, "categoria"),
                "importo": get_typed_value(body, float, "importo"),
                "occurred_at": parse_timestamp(
                    body, date_fields[line["collection_name"]]
                ),
            }


def document_collections_import(tables):
    versions = group_by(_parse_document_lines(tables), "collection_name", "object_id")
    return [lines[-1] for lines in versions.values()]


def _get_documents(tables, collection):
    return group_by(document_collections_import(tables), "collection_name")[
        (collection,)
    ]


def document_invoices_over_amount(tables):
    for row in _get_documents(tables, "fatture"):
        if (row["importo"] or 0) > 65:
            invoice = row | {"data_fattura": row["occurred_at"]}
            yield select_columns(invoice, "id_fattura", "data_fattura", "importo")


def document_customer_invoices(tables):
    invoices = group_by(_get_documents(tables, "fatture"), "id_cliente")
    for customer in _get_documents(tables, "clienti"):
        amounts = [
            select_columns(row, "importo")
            for row in invoices[(customer["id_cliente"],)]
        ]
        amounts.sort(key=lambda row: (row["importo"] is not None, row["importo"] or 0))
        yield {"id_cliente": customer["id_cliente"], "fatture": amounts}


def document_expenses_at_instant(tables):
    target_times = [
        datetime.datetime(2020, 3, 1, 8, 0, 0, us, datetime.UTC) for us in (0, 100_000)
    ]
    for row in _get_documents(tables, "spese"):
        if row["occurred_at"] in target_times:
            expense = {"object_id": row["object_id"], "data_spesa": row["occurred_at"]}
            yield expense | select_columns(row, "categoria", "importo")


def stream_daily_expenses(tables):
    daily_amounts = defaultdict(list)
    dedup_columns = (
        "collection_name",
        "occurred_at",
        "categoria",
        "importo",
        "object_id",
    )
    for collection, event_time, category, amount, _ in group_by(
        _parse_document_lines(tables), *dedup_columns
    ):
        if collection == "spese" and event_time:
            daily_amounts[event_time.date(), category].append(
                round_to_four_places(amount or 0)
            )
    for (day, category), amounts in daily_amounts.items():
        totals = {"expense_count": len(amounts), "amount": sum(amounts)}
        yield {"expense_day": day, "categoria": category, **totals}


def customer_source_reconciliation(tables):
    customers = _get_documents(tables, "clienti")
    documents = [row | {"numero_cliente": row["id_cliente"]} for row in customers]
    sources = {
        "csv_rows": group_by(customer_csv_import(tables), "numero_cliente"),
        "json_rows": group_by(json_customers_import(tables), "numero_cliente"),
        "registry_rows": group_by(tables["customer_registry"], "numero_cliente"),
        "document_rows": group_by(documents, "numero_cliente"),
    }
    for key in set().union(*sources.values()) - {(None,)}:
        counts = {source: len(rows[key]) for source, rows in sources.items()}
        name_count = len(
            {row["nome"] for rows in sources.values() for row in rows[key]} - {None}
        )
        consistent = all(counts.values()) and name_count == 1
        yield {
            "numero_cliente": key[0],
            **counts,
            "name_count": name_count,
            "consistent": consistent,
        }


def customer_master_merge(tables):
    bodies = {
        line["line_id"]: parse_json(line["body"]) for line in tables["collection_docs"]
    }

    def normalize_customer(row, region_column):
        return row | {
            "data_nascita": iso_date(row["data_nascita"]),
            "regione": row[region_column],
        }

    def normalize_document(row):
        extra_fields = {
            name: get_typed_value(bodies[row["line_id"]], str, name)
            for name in ("cognome", "regione")
        }
        return row | extra_fields | {"numero_cliente": row["id_cliente"]}

    sources = {
        "registry": [
            normalize_customer(row, "regione_residenza")
            for row in tables["customer_registry"]
        ],
        "csv": customer_csv_import(tables),
        "json": [
            normalize_customer(row, "residenza_regione")
            for row in json_customers_flatten(tables)
        ],
        "documents": map(normalize_document, _get_documents(tables, "clienti")),
    }
    sources = {
        source: group_by(rows, "numero_cliente") for source, rows in sources.items()
    }
    for key in {key for customers in sources.values() for key in customers} - {(None,)}:
        values = dict.fromkeys(["nome", "cognome", "data_nascita", "regione"])
        provenance = {f"{name}_source": None for name in values}
        for name in values:
            for source, customers in reversed(sources.items()):
                counts = Counter(
                    row[name] for row in customers[key] if row.get(name) is not None
                )
                if counts:
                    values[name] = min(
                        counts, key=lambda value: (-counts[value], value)
                    )
                    provenance[f"{name}_source"] = source
        yield {"numero_cliente": key[0], **values, **provenance}
