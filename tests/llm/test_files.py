import pytest

from starloom.llm.files import committed_file


def test_failed_write_cleans_up_and_preserves_committed_file(tmp_path):
    with committed_file(f"file:{tmp_path}", "shard") as stream:
        stream.write(b"whole")
    with pytest.raises(RuntimeError), committed_file(
        f"file:{tmp_path}", "shard"
    ) as stream:
        stream.write(b"half")
        raise RuntimeError
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "shard": b"whole"
    }


def test_allows_concurrent_writes_to_same_file(tmp_path):
    output_dir = f"file:{tmp_path}"
    with committed_file(output_dir, "shard") as stream_a, committed_file(
        output_dir, "shard"
    ) as stream_b:
        stream_a.write(b"equal")
        stream_b.write(b"equal")
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "shard": b"equal"
    }
