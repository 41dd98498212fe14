from types import SimpleNamespace

import pytest

from starloom.operators.constraints import ConstraintError
from starloom.plans.warehouse.migration import alter_column
from starloom.storage import Folder, Table
from starloom.storage.scratch import get_checkpoint_dir
from tests.helpers import collect_sorted_tuples


def test_read_returns_only_committed_rows(spark, root):
    table = Table(spark, root, "id int")
    assert table.read().dtypes == [("id", "int")] and not table.exists()
    table.replace(spark.range(2), load_id=5)
    staged = table.draft(spark.range(7, 8))
    assert collect_sorted_tuples(Table(spark, root, "id int").read()) == [(0,), (1,)]
    table.append(staged, load_id=6)
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (7,)]
    assert collect_sorted_tuples(table.read_loads([5])) == [(0,), (1,)]
    assert table.has_applied(6) and not table.has_applied(7)
    table.truncate()
    assert table.read().isEmpty() and not table.has_applied(5)


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged(spark, root, write):
    table = Table(spark, root, "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        write(
            table,
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('disk on fire')) id"
            ),
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_replace_can_read_from_target_table(spark, root):
    table = Table(spark, root, "id bigint")
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 1 AS id"))
    assert collect_sorted_tuples(table.read()) == [(1,), (2,)]


def test_upsert_rewrites_only_affected_partitions(spark, root):
    table = Table(spark, root, "day int, id int, note string")
    for rows in ([(1, 1, "a"), (2, 1, "b"), (2, 2, "c")], [(2, 1, "d"), (3, 1, "e")]):
        old_folders = table.version.folders
        table.upsert(spark.createDataFrame(rows, table.schema), ["day", "id"], by="day")
    assert collect_sorted_tuples(table.read()) == [
        (1, 1, "a"),
        (2, 1, "d"),
        (2, 2, "c"),
        (3, 1, "e"),
    ]
    assert [folder in table.version.folders for folder in sorted(old_folders)] == [
        True,
        False,
    ]
    staged_folders = table.draft(table.read()).folders
    assert table.unused_folders() == sorted(
        f"{root}/{name}" for name in [max(old_folders), *staged_folders]
    )


def test_concurrent_append_raises_write_conflict(spark, root):
    first_writer, second_writer = (Table(spark, root, "id bigint") for _ in range(2))
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError, match="written by someone else"):
        second_writer.append(spark.range(1))
    assert collect_sorted_tuples(second_writer.read()) == [(0,)]


def test_path_with_glob_characters_is_rejected(spark, root):
    with pytest.raises(ValueError, match="as a pattern"):
        Table(spark, f"{root}/[old]", "id bigint")


def test_create_text_does_not_overwrite_existing_file(spark, root):
    folder = Folder(spark, root)
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_checkpoint_dir(session) == "hdfs:///work/starloom"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_alter_column_validates_existing_rows(spark, root):
    table = Table(spark, root, "city string, code string, note string")
    table.replace(
        spark.createDataFrame([("Åre", "1", None), ("Åre", "2", "x")], table.schema)
    )
    with pytest.raises(ConstraintError, match="missing note"):
        alter_column(table, "note", "string", nullable=False)
    with pytest.raises(ConstraintError, match="note is no int"):
        alter_column(table, "note", "int")
    with pytest.raises(ConstraintError, match=r"repeated \(city\)"):
        alter_column(table, "code", "int", unique=["city"])
    alter_column(table, "code", "int", nullable=False, unique=["city", "code"])
    assert collect_sorted_tuples(table.read()) == [("Åre", 1, None), ("Åre", 2, "x")]
    assert not table.schema["code"].nullable


def test_alter_column_rejects_overflowing_cast(spark, root):
    table = Table(spark, root, "id bigint")
    table.replace(spark.range(2**31 - 1, 2**31 + 1))
    with pytest.raises(ConstraintError, match=r"id is no int \(1\)"):
        alter_column(table, "id", "int")
