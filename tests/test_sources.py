"""Test source readers on inline file contents. The malformed files are synthetic."""

import datetime
import json
import random
import zipfile

import pytest

from starloom.plans.imports.customer_csv import customer_file_preview
from starloom.plans.imports.workbooks import (
    stored_sheet_tables,
    workbook_detail_import,
    workbook_sheets_import,
    workbook_typed_tables,
)
from starloom.sources import bulk
from starloom.sources.delimited import split_csv
from starloom.sources.documents import read_documents, read_export
from starloom.sources.folders import read_folder
from starloom.sources.sequences import read_fasta, read_large_fasta, read_large_genbank
from starloom.sources.sheet_tables import build_typed_tables
from starloom.sources.workbooks import (
    parse_column_selection,
    read_excel_sheets,
    explode_sheet_cells,
)
from tests import made_up
from tests.brute_force import imports
from tests.brute_force.formats import csv_records, select_columns
from tests.helpers import assert_same_rows, collect_dicts, frame, collect_sorted_tuples

SAMPLE_DATE = datetime.date(2021, 3, 1)


def test_split_csv_matches_reference_parser(spark):
    rng = random.Random(3)
    alphabet = 'a;;""\n\r \ufeff'
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(5000)]
    files_df = frame(spark, "invoice_files", made_up.files(texts))
    actual = collect_sorted_tuples(split_csv(files_df), "file_id", "records")
    assert [records for _, records in actual] == [csv_records(text) for text in texts]


def test_split_csv_handles_large_fields_and_records(spark):
    texts = ['"' + 'a""\n' * 200_000 + '"', '"a";' * 200_000, '"' + "a;\n" * 200_000]
    parsed_df = split_csv(frame(spark, "invoice_files", made_up.files(texts)))
    sizes_df = parsed_df.selectExpr(
        "file_id", "array_size(records[0])", "length(records[0][0])"
    )
    assert collect_sorted_tuples(sizes_df) == [
        (1, 1, 600_000),
        (2, 200_001, 1),
        (3, None, None),
    ]


def test_read_folder_returns_files_as_dataframe(spark, folder):
    files_df = read_folder(spark, folder("notes\n>A1 first\r\nAC\r\nGT\r\n", ">B2"))
    records_df = read_fasta(files_df, full_sequence=True)
    assert collect_sorted_tuples(records_df, "accessid", "sequenza") == [
        ("A1", "ACGT"),
        ("B2", None),
    ]


def test_read_large_fasta_numbers_records_across_splits(tiny_splits, folder):
    contents = [
        file["content"]
        for file in made_up.generate_edge_case_tables(seed=2)["fasta_files"]
    ]
    contents = ["".join(contents), ">first", "no record"]
    records_df = read_large_fasta(tiny_splits, folder(*contents), full_sequence=True)
    columns = ["record_no", "accessid", "title", "sequenza"]
    expected = imports.fasta_full_sequences({"fasta_files": made_up.files(contents)})
    assert_same_rows(
        collect_dicts(records_df.select(columns)),
        [select_columns(row, *columns) for row in expected],
    )


def test_read_large_genbank_matches_reference_parser(tiny_splits, folder):
    records = [
        f"LOCUS\r\nDEFINITION  a\r\n  b.\r\nACCESSION A{n}\r\n//\r\n" for n in range(9)
    ]
    contents = [
        "notes\n".join(records) + "LOCUS\nACCESSION cut",
        "x LOCUS\n//\nLOCUS\n//",
    ]
    contents.append("LOCUS\nACCESSION A1\n// no end\nLOCUS\nACCESSION B2\n//\n")
    columns = ["record_no", "accession", "description"]
    records_df = read_large_genbank(tiny_splits, folder(*contents)).select(columns)
    expected = imports.genbank_import({"genbank_files": made_up.files(contents)})
    assert_same_rows(
        collect_dicts(records_df), [select_columns(row, *columns) for row in expected]
    )


def test_export_keeps_latest_record_per_document(tiny_splits, folder):
    lines = [
        json.dumps({"_id": {"$oid": str(n % 3)}, "n": n}) + "\n" for n in range(40)
    ]
    export_df = read_export(
        tiny_splits, folder("".join(lines), lines[0] + '{"_id'), "numbers"
    )
    documents_df = read_documents(export_df, "numbers", "n bigint")
    assert collect_sorted_tuples(documents_df, "object_id", "n") == [
        ("0", 0),
        ("1", 37),
        ("2", 38),
    ]


def test_quote_handling_depends_on_reader(spark, folder):
    delimited_df = bulk.read_delimited(spark, folder('h\r\n"é";\r\n'), ["a", "b"])
    assert collect_sorted_tuples(delimited_df) == [('"é"', None)]
    path = folder('h;h\n"x;""y""\nz";""\n')
    quoted_df = bulk.read_quoted_csv(spark, path, ["a", "b"])
    assert collect_sorted_tuples(quoted_df) == [('x;"y"\nz', None)]


@pytest.mark.parametrize("read", [bulk.read_delimited, bulk.read_quoted_csv])
@pytest.mark.parametrize("line", ["1", "1;2;3"])
def test_wrong_field_count_fails_despite_column_pruning(spark, folder, read, line):
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED|wrong_width"):
        read(spark, folder(f"a;b\n{line}\n"), ["a", "b"]).select("a").collect()


def test_schema_inference_supports_decimal_comma(spark, folder):
    df = bulk.read_csv_headerless(
        spark, folder("1;1,5;a,b;\n2;2;3,5;\n"), ["i", "d", "t", "e"]
    )
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_sorted_tuples(df) == [(1, 1.5, "a,b", None), (2, 2.0, "3,5", None)]


def test_columns_are_selected_by_header_in_file_order(spark, folder):
    path = folder("n.o;name;born\n7;Zoë;01/03/2017\n")
    df = bulk.read_csv_columns(spark, path, ["born", "n.o"])
    assert (df.columns, collect_sorted_tuples(df)) == (
        ["n.o", "born"],
        [(7, "01/03/2017")],
    )
    with pytest.raises(ValueError, match="no column age"):
        bulk.read_csv_columns(spark, path, ["age"])


@pytest.mark.parametrize(("dayfirst", "month", "day"), [(False, 1, 3), (True, 3, 1)])
def test_date_parsing_respects_dayfirst(spark, folder, dayfirst, month, day):
    path = folder("no;born\n07;01/03/2017\n")
    df = bulk.read_csv_typed(spark, path, ["born"], dayfirst, {"no": "int"})
    assert collect_sorted_tuples(df) == [(7, datetime.datetime(2017, month, day))]


def test_row_order_is_preserved_across_splits(tiny_splits, folder):
    path = folder(*["".join(f"{name};{99 - n}\n" for n in range(60)) for name in "ab"])
    slice_df = bulk.read_csv_rows(
        tiny_splits, path, ["file", "n"], skiprows=30, nrows=2
    )
    expected = [
        (name, line_no, str(100 - line_no)) for name in "ab" for line_no in (31, 32)
    ]
    assert collect_sorted_tuples(slice_df, "file", "line_no", "n") == expected
    head = bulk.head_rows(
        bulk.read_delimited(tiny_splits, path, ["file", "n"]), 25
    ).collect()
    assert [tuple(row) for row in head] == [("a", str(99 - n)) for n in range(1, 26)]


def test_read_json_infers_schema_and_rejects_truncated_input(spark, folder):
    df = bulk.read_json(spark, folder('[{"a": {"b": 1}},\n {"c": ["x"]}]', "[]"))
    assert collect_dicts(df) == [{"a": {"b": 1}, "c": None}, {"a": None, "c": ["x"]}]
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        bulk.read_json(spark, folder('[{"c": 1}, {"c"'), "c bigint").collect()


def test_preview_respects_skip_and_take(spark, tmp_path):
    files = made_up.files(["exported today\n\nNome;Regione\na\nb\nc\n"])
    data_dir = made_up.write_tables(tmp_path, {"customer_files": files})
    preview_df = customer_file_preview(spark, data_dir, skip=1, take=2)
    assert collect_sorted_tuples(preview_df, "record_no", "nome") == [
        (1, "a"),
        (2, "b"),
    ]


def test_parse_column_selection():
    assert parse_column_selection("A:D, f,Z:AB") == [1, 2, 3, 4, 6, 26, 27, 28]
    with pytest.raises(ValueError):
        parse_column_selection("A1")


def test_sheet_and_columns_are_configurable(spark, tmp_path):
    workbook = made_up.workbook(
        {"x": [["h"], [1]], "Lines": [[], ["skipped", 7, SAMPLE_DATE, "Pen", 2, 9.5]]}
    )
    data_dir = made_up.write_tables(
        tmp_path, {"workbook_files": made_up.files([workbook])}
    )
    lines_df = workbook_detail_import(spark, data_dir, sheet="Lines", letters="B:F")
    assert collect_sorted_tuples(lines_df) == [(1, 2, 7, SAMPLE_DATE, "Pen", 2.0, 9.5)]
    assert collect_sorted_tuples(
        workbook_sheets_import(spark, data_dir, sheet="x"), "header"
    ) == [("h",)]


def test_custom_number_formats_distinguish_dates_from_numbers(spark):
    styles = """<styleSheet xmlns="urn:styles"><numFmts>
        <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
        <numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
        <cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="31"/></cellXfs>
        </styleSheet>"""
    cells = [(' s="1"', "<v>59</v>"), (' s="1"', "<v>61</v>"), (' s="2"', "<v>61</v>")]
    cells.append((' s="3"', "<v>62</v>"))
    workbook = made_up.workbook({"s": [[], cells]}, {"xl/styles.xml": styles})
    df = read_excel_sheets(
        frame(spark, "workbook_files", made_up.files([workbook]))
    ).rows
    assert collect_sorted_tuples(
        explode_sheet_cells(df), "column_no", "number_value", "date_value"
    ) == [
        (1, None, datetime.date(1900, 2, 28)),
        (2, None, datetime.date(1900, 3, 1)),
        (3, 61.0, None),
        (4, None, datetime.date(1900, 3, 2)),
    ]


def test_corrupt_workbooks_are_rejected_without_failing_valid_ones(spark):
    def make_workbook(row_xml):
        sheet_xml = (
            f'<worksheet xmlns="urn:sheet"><sheetData>{row_xml}</sheetData></worksheet>'
        )
        return made_up.workbook({"s": []}, {"xl/worksheets/sheet1.xml": sheet_xml})

    valid = make_workbook('<row r="1"><c r="A1"><v>1</v></c></row>')
    as_bzip2 = bytearray(valid)
    as_bzip2[valid.index(b"PK\x01\x02") + 10] = zipfile.ZIP_BZIP2
    corrupt = [
        make_workbook('<row r="99999999999"><c><v>1</v></c></row>'),
        make_workbook('<row r="1"><c r="ZZZZZZZZZZ1"><v>1</v></c></row>'),
        bytes(as_bzip2),
    ]
    decoded = read_excel_sheets(
        frame(spark, "workbook_files", made_up.files([valid, *corrupt]))
    )
    assert collect_sorted_tuples(decoded.refusals, "file_id") == [(2,), (3,), (4,)]


def test_typed_tables_match_columns_by_name_without_data_loss(spark):
    first = {
        "S": [
            ["No", "Day", "Sum", "Mixed", "no", "No"],
            [1, SAMPLE_DATE, 2, 5, "a", "b", "c"],
        ]
    }
    second = {
        "S": [["Mixed", "Sum", "No"], ["n/a", 2.5, 2]],
        "T": [["row_no"], [SAMPLE_DATE]],
    }
    files_df = frame(
        spark, "workbook_files", made_up.files(map(made_up.workbook, [first, second]))
    )
    tables = build_typed_tables(read_excel_sheets(files_df).rows)
    assert collect_dicts(tables["T"]) == [
        {"file_id": 2, "row_no": 2, "row_no_": SAMPLE_DATE, "unfit": None}
    ]
    columns = ["No", "Day", "Sum", "Mixed", "no_", "No_6", "column_7"]
    assert [dict(tables["S"].dtypes)[name] for name in columns[:3]] == [
        "bigint",
        "date",
        "double",
    ]
    assert collect_sorted_tuples(tables["S"], *columns) == [
        (1, SAMPLE_DATE, 2.0, "5", "a", "b", "c"),
        (2, None, 2.5, "n/a", None, None, None),
    ]


def test_type_inference_tolerates_single_mismatched_cell(spark):
    workbook = made_up.workbook(
        {"S": [["Day", "Sum"], ["soon", SAMPLE_DATE], *[[SAMPLE_DATE, 2.5]] * 19]}
    )
    files_df = frame(spark, "workbook_files", made_up.files([workbook]))
    rows = collect_dicts(
        build_typed_tables(read_excel_sheets(files_df).rows)["S"].orderBy("row_no")
    )
    assert [select_columns(row, "Day", "Sum", "unfit") for row in rows[:2]] == [
        {"Day": None, "Sum": None, "unfit": [("Day", "soon"), ("Sum", "2021-03-01")]},
        {"Day": SAMPLE_DATE, "Sum": 2.5, "unfit": None},
    ]


def test_typed_tables_include_empty_sheets_and_header_only_columns(
    spark, tmp_path, root
):
    sheets = {
        "S": [["No", "Unused", "Day", 'a"b'], [1, None, SAMPLE_DATE, "x"]],
        "Bare": [["Id"]],
        "Void": [],
    }
    data_dir = made_up.write_tables(
        tmp_path, {"workbook_files": made_up.files([made_up.workbook(sheets)])}
    )
    schema = 'No bigint, Unused string, Day date, a"b string'
    assert collect_sorted_tuples(workbook_typed_tables(spark, data_dir, root)) == [
        ("Bare", None, None, "Id string", None),
        ("S", 1, 2, schema, '{"No":1,"Day":"2021-03-01","a\\"b":"x"}'),
        ("Void", None, None, "", None),
    ]
    tables = stored_sheet_tables(spark, root)
    assert collect_sorted_tuples(tables["S"]) == [
        (1, 2, 1, None, SAMPLE_DATE, "x", None)
    ]
    assert "Id" in tables["Bare"].columns and tables["Void"].collect() == []


def test_spark_job_count_is_independent_of_sheet_name_count(spark, tmp_path):
    def count_jobs(num_sheet_names: int) -> int:
        workbooks = made_up.files(
            made_up.workbook({f"S{n % num_sheet_names}": [["a"], [n]]})
            for n in range(60)
        )
        data_dir = made_up.write_tables(
            tmp_path / str(num_sheet_names), {"workbook_files": workbooks}
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", data_dir)
        try:
            assert len(workbook_typed_tables(spark, data_dir).collect()) == 60
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(data_dir))

    # Adaptive query execution may skip or add a broadcast, depending on which stage finishes first.
    assert abs(count_jobs(60) - count_jobs(1)) <= 2
