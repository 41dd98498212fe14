import gzip
import hashlib
import random

import pytest

from starloom.llm.warc import read_warc, write_warc
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words

_PAGE_SCHEMA = "page_id long, url string, html string"
_SMALL_SIZE_LIMITS = {"file_bytes": 20_000, "shard_bytes": 100_000}


def _create_pages_df(spark, page_ids=range(300)):
    rng = random.Random(1)
    rows = [
        (n, f"http://example.org/{n}", " ".join(generate_words(rng, 200)))
        for n in page_ids
    ]
    return documents(spark, rows, _PAGE_SCHEMA)


def _read_warc_files(archive_dir) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_round_trip_preserves_edge_case_pages(spark, root):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        "é" * 3_000_000,
    ]
    urls = [None, "", "http://example.org/a b\r\nWARC-Type: x", "http://example.org/é"]
    rows = [(n, urls[n % 4], text) for n, text in enumerate(texts)] + [
        (None, None, "no id")
    ] * 2
    write_warc(documents(spark, rows, _PAGE_SCHEMA), root)
    records_df = read_warc(spark, root)
    expected_df = spark.createDataFrame(
        [(n, (html or "").encode()) for n, _, html in rows], "n long, b binary"
    )
    assert collect_sorted_tuples(
        records_df, "page_id", "payload"
    ) == collect_sorted_tuples(expected_df)
    assert len(set(collect_sorted_tuples(records_df, "record_id"))) == len(rows)
    assert ("http://example.org/a%20b%0D%0AWARC-Type:%20x",) in collect_sorted_tuples(
        records_df, "url"
    )


def test_large_duplicate_payloads_become_revisit_records_referencing_max_id(
    spark, root
):
    large_payload = "é" * 500
    small_payload = "x" * 999
    rows = [
        (n, f"http://example.org/{n}", large_payload if n % 2 else small_payload)
        for n in range(400)
    ]
    rows += [
        rows[1],
        rows[399],
        (1, "http://example.org/1", "y" * 2000),
        (None, None, large_payload),
    ]
    assert (
        write_warc(
            documents(spark, rows, _PAGE_SCHEMA), root, **_SMALL_SIZE_LIMITS
        ).count()
        > 3
    )
    records = collect_dicts(read_warc(spark, root))
    records_by_id = {record["record_id"]: record for record in records}
    revisits = [record for record in records if record["record_type"] == "revisit"]
    assert len(records_by_id) == len(rows)
    assert sorted(record["page_id"] for record in revisits) == [1, *range(1, 399, 2)]
    for record in revisits:
        assert (record["refers_to"], record["payload_bytes"]) == (399, 1000)
        assert record["payload"] is None
        payload = records_by_id[record["refers_to_record"]]["payload"]
        assert record["payload_digest"] == hashlib.sha1(payload).hexdigest()


def test_archives_are_sorted_size_limited_partition_independent_and_match_manifest(
    spark, tmp_path
):
    manifest = collect_sorted_tuples(
        write_warc(_create_pages_df(spark), str(tmp_path / "one"), **_SMALL_SIZE_LIMITS)
    )
    write_warc(
        _create_pages_df(spark).repartition(7),
        str(tmp_path / "other one"),
        **_SMALL_SIZE_LIMITS,
    )
    files = _read_warc_files(tmp_path / "one")
    assert files == _read_warc_files(tmp_path / "other one")
    assert max(map(len, files.values())) <= _SMALL_SIZE_LIMITS["file_bytes"]
    assert {"shard-000000-00001.warc.gz", "shard-000002-00000.warc.gz"} <= set(files)
    assert manifest == [
        (
            name,
            gzip.decompress(data).count(b"WARC/1.1\r\n"),
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        for name, data in files.items()
    ]
    records = sorted(
        collect_dicts(read_warc(spark, str(tmp_path / "one"))),
        key=lambda record: record["file"],
    )
    assert [record["page_id"] for record in records] == list(range(300))


def test_skewed_page_id_is_split_across_shards(spark, root):
    record_counts = collect_sorted_tuples(
        write_warc(_create_pages_df(spark, [7] * 300), root, shard_bytes=100_000),
        "n_records",
    )
    assert len(record_counts) > 2 and max(record_counts) < (150,)


def test_uncommitted_archive_is_unreadable_and_can_be_overwritten(spark, tmp_path):
    # Simulate stale files left by a failed run.
    (tmp_path / "shard-000000-00000.warc.gz").write_bytes(b"stale")
    (tmp_path / "shard-000099-00000.warc.gz").write_bytes(b"stale")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(_create_pages_df(spark), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 300
    with pytest.raises(FileExistsError):
        write_warc(_create_pages_df(spark), str(tmp_path))


def test_read_raises_on_corrupt_payload(spark, tmp_path):
    write_warc(documents(spark, [(1, "u", "intact")], _PAGE_SCHEMA), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"intact", b"broken"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_read_raises_on_manifest_checksum_mismatch_even_with_valid_records(
    spark, tmp_path
):
    write_warc(documents(spark, [(1, "u", "intact")], _PAGE_SCHEMA), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    # Deliberately alter the gzip header timestamp, which no record digest covers.
    file.write_bytes(file.read_bytes()[:4] + b"time" + file.read_bytes()[8:])
    with pytest.raises(Exception, match="not the file that the manifest lists"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, root):
    assert write_warc(documents(spark, [], _PAGE_SCHEMA), root).count() == 0
    assert read_warc(spark, root).count() == 0
