"""A durable, append-only record of the steps a job has finished.

Each finished step is one small JSON file, written under a temporary hidden
name and then renamed into place, so a step is either recorded whole or not
at all; a job that stops while recording a step simply redoes it.  The log
lives in a hidden directory (leading underscore) that table reads skip.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from tidemark.sources import files


class ProgressLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _file(self, n: int, step: str) -> str:
        return f"{self.path}/{n:04d}-{step}.json"

    def steps(self) -> list[tuple[int, str]]:
        out = []
        for name in files.list_files(self.spark, self.path):
            stem, _, ext = name.rpartition(".")
            n, _, step = stem.partition("-")
            if ext == "json" and n.isdigit():
                out.append((int(n), step))
        return sorted(out)

    def done(self) -> set[str]:
        return {s for _, s in self.steps()}

    def record(self, step: str, **info) -> None:
        n = (max((k for k, _ in self.steps()), default=0)) + 1
        payload = json.dumps({"step": step, **info}, default=str)
        files.write_text_atomically(self.spark, self._file(n, step), payload)

    def info(self, step: str) -> dict:
        for n, s in reversed(self.steps()):
            if s == step:
                return json.loads(files.read_text(self.spark, self._file(n, s)))
        raise KeyError(step)

    def all_info(self, step: str) -> list[dict]:
        """What each recording of a step has told, oldest first."""
        return [json.loads(files.read_text(self.spark, self._file(n, s))) for n, s in self.steps() if s == step]

    def finished_at(self) -> int:
        """Modification time of the last recorded step (0 when empty)."""
        steps = self.steps()
        if not steps:
            return 0
        n, s = steps[-1]
        return files.modification_time(self.spark, self._file(n, s))
