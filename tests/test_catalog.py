from pathlib import Path

from starloom.catalog import all_jobs


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_jobs() if f"| `{name}`" not in jobs_doc] == []
