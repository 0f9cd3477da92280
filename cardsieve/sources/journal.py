"""Persistent journal of completed job steps, used to resume a job after a restart."""

import json
from dataclasses import dataclass
from typing import Any

from cardsieve.sources import files
from cardsieve.sources.warehouse import Warehouse

FILENAME_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"


@dataclass(frozen=True)
class Journal:
    """Job progress, stored as one small JSON file per completed step under the warehouse root."""

    warehouse: Warehouse
    job: str

    def record(self, step: str, entry: dict[str, Any]) -> None:
        """Mark a step as completed and save the metadata that later steps need."""
        files.write_text(self.warehouse.spark, self._path(step), json.dumps(entry))

    def find(self, step: str) -> dict[str, Any] | None:
        """Return a step's entry, or None if it never completed or the entry is truncated."""
        if not files.exists(self.warehouse.spark, self._path(step)):
            return None
        try:
            return json.loads(files.read_text(self.warehouse.spark, self._path(step)))
        except json.JSONDecodeError:
            return None

    def steps(self) -> list[str]:
        """List the steps that have a journal entry, including partially written ones."""
        filenames = files.list_folder(self.warehouse.spark, self._folder)
        return [name.removesuffix(".json") for name in filenames]

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.root}/journal/{self.job}"

    def _path(self, step: str) -> str:
        return f"{self._folder}/{step}.json"
