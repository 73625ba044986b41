"""The command-line runner offers every ready-made job and nothing else."""

from __future__ import annotations

from tidemark.__main__ import job_names


def test_job_names():
    names = job_names()
    assert "scd2_merge_dynamic" in names and "monthly_open_counts" in names
    assert "table" not in names and "table_path" not in names
    assert not [n for n in names if n.startswith("_")]
