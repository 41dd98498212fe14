"""Tests for path-based CSV reads of files split across tasks. Malformed inputs are synthetic."""

import datetime
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.plans.warehouse.runner import Warehouse
from starloom.sources import bulk
from starloom.sources.large_csv import read_records
from starloom.storage import stage
from tests import made_up
from tests.brute_force import warehouse as by_hand
from tests.brute_force.formats import csv_records, group_by, plain_records
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    python_tables,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("quoted", "by_character"), [(True, csv_records), (False, plain_records)]
)
def test_read_records_matches_reference_parser(
    tiny_splits, folder, quoted, by_character
):
    rng = random.Random(5)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices('a;;""\n\n\r \ufeff', k=rng.randint(0, max_length)))

    texts = [random_text(9) for _ in range(40)] + [
        "a\r",
        "a\n\r",
        '\ufeff"a"\r',
        '"a"\r\n',
    ]
    for line_end in ("\n", "\r\n"):
        text = made_up.format_csv(
            [[random_text(40), random_text(5)] for _ in range(12)], line_end
        )
        texts += [text, text + '"', '"' + "\n" * 200 + '"x']
    rows_by_file = group_by(
        collect_dicts(read_records(tiny_splits, folder(*texts), quoted=quoted)),
        "file_name",
    )
    actual = [[] for _ in texts]
    for (name,), rows in rows_by_file.items():
        is_valid = not any(row["fault"] for row in rows)
        records = (
            sorted((r["record_no"], r["fields"]) for r in rows) if is_valid else None
        )
        actual[int(Path(name).stem)] = records
    assert actual == [
        parsed and list(enumerate(parsed, 1)) for parsed in map(by_character, texts)
    ]


def test_read_csv_with_all_options(spark, folder):
    path = folder(
        'note\n"two\nlines"\n007|"Ada\nLee"|1,5|1/3/2017|x\n8|\ufffd|NA\nunread|able|here\n'
    )
    decoded = bulk.read_csv(
        spark,
        path,
        sep="|",
        names=["no", "name", "sum", "day", "unused"],
        usecols=["day", "sum", "name", "no"],
        dtype={"sum": "decimal(9,2)", "day": "date"},
        infer_numbers=True,
        decimal=",",
        dayfirst=True,
        na_values=["NA"],
        skiprows=2,
        nrows=2,
    )
    assert collect_sorted_tuples(decoded.all_rows().drop("file_name")) == [
        (1, 7, "Ada\nLee", Decimal("1.50"), datetime.date(2017, 3, 1)),
        (2, 8, "\ufffd", None, None),
    ]


def test_invalid_files_are_fully_rejected_with_reason(spark, folder):
    files = {
        "a;b\n1;1\n2;1.5": "unreadable b",
        'a;b\n1;1\nYes;"1"x': "malformed",
        "a;b\n1;x\n1;1;1": "too many fields",
        "a;c": "no column b",
        'b;a\n2,5;"Ada\nLee"': None,
    }
    path = folder(*files)
    Path(path, "9.txt").write_bytes("a;b\nZoë;1".encode("latin-1"))
    decoded = bulk.read_csv(spark, path, dtype={"b": "double"}, decimal=",")
    reasons = [reason for _, reason in collect_sorted_tuples(decoded.refusals)]
    assert reasons == [*filter(None, files.values()), "not UTF-8"]
    assert collect_sorted_tuples(decoded.rows, "a", "b") == [("Ada\nLee", 2.5)]
    with pytest.raises(ValueError, match="1.txt malformed"):
        decoded.all_rows()


def test_row_range_keeps_line_numbers_across_splits(tiny_splits, folder):
    tiny_splits.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    path = folder("".join(f"{n}\n" for n in range(1, 3000)))
    df = bulk.read_csv_rows(tiny_splits, path, ["n"], skiprows=3, nrows=2000)
    assert collect_sorted_tuples(df, "line_no", "n") == [
        (n, str(n)) for n in range(4, 2004)
    ]


def test_lines_per_task_stay_bounded_as_file_grows(spark, folder, computed):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.maxPartitionBytes", "256k")

    def get_max_lines_per_task(num_records: int) -> int:
        computed.clear()
        read_records(session, folder('"a";1\n' * num_records))
        lines_df = stage(computed[0].withColumn("task", F.spark_partition_id()))
        return max(count for _, count in lines_df.groupBy("task").count().collect())

    assert get_max_lines_per_task(800_000) < 4 * get_max_lines_per_task(80_000)


def test_quote_state_and_record_numbers_carry_over_within_large_split(spark, folder):
    records = [[str(n), 'a\n"\nb'] for n in range(5000)]
    records.insert(2500, ["long", "x;y\n" * 10_000])
    text = made_up.format_csv(records, "\n").removesuffix("\n")
    actual_df = read_records(spark, folder(text, text + '\n"' + "x\n" * 5000))
    is_first_file = F.col("file_name").endswith("0.txt")
    assert collect_sorted_tuples(
        actual_df.where(is_first_file), "record_no", "fields"
    ) == list(enumerate(records, 1))
    assert set(
        collect_sorted_tuples(actual_df.where(~is_first_file), "record_no", "fault")
    ) == {(None, "malformed")}


def test_large_batch_run_log_matches_small_batch_reference(
    spark, data_root, tmp_path, root
):
    tables = python_tables(str(data_root / "sf0.01"))
    warehouse = Warehouse(spark, root)
    for (batch_id,), files in sorted(
        group_by(tables["delivery_files"], "batch_id").items()
    ):
        input_dirs = {
            kind: tmp_path / f"{kind}-{batch_id}" for kind in ("orders", "returns")
        }
        for path in input_dirs.values():
            path.mkdir()
        for file in files:
            (input_dirs[file["kind"]] / f"{file['file_id']}.csv").write_bytes(
                file["content"].encode()
            )
        warehouse.load_large_batch(batch_id, *map(str, input_dirs.values()))
    assert_same_rows(
        collect_dicts(warehouse.run_log()), by_hand.warehouse_restart(tables)
    )
