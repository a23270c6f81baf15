"""A journal of a run's completed stages, so that a retry can resume where the run stopped."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import SparkSession

from tillhouse.storage.folders import exists, read_text_file, write_text_atomic

log = logging.getLogger(__name__)

Outcome = TypeVar("Outcome")


@dataclass(frozen=True)
class RunJournal:
    """Stores one marker file per completed stage in the run folder's ``journal`` subfolder."""

    spark: SparkSession
    run_folder: str

    def has_finished(self, stage: str) -> bool:
        """Return whether the stage has completed."""
        return exists(self.spark, self._note(stage))

    def once(self, stage: str, action: Callable[[], Outcome]) -> Outcome:
        """Run a stage unless it has already completed. Its result is saved as JSON and returned."""
        if self.has_finished(stage):
            log.info("Stage %s of %s has finished before", stage, self.run_folder)
            return json.loads(read_text_file(self.spark, self._note(stage)))
        result = action()
        write_text_atomic(self.spark, self._note(stage), json.dumps(result))
        return result

    def _note(self, stage: str) -> str:
        return f"{self.run_folder}/journal/{stage}.json"
