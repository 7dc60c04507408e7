"""Marker files that track the progress of each full refresh of a warehouse."""

from dataclasses import dataclass

from nightreel.sources import files
from nightreel.sources.warehouse import Warehouse

_RUN_LOG_FOLDER = "_runs"
_FINISHED = "run"


@dataclass(frozen=True)
class Run:
    """A refresh run and its marker directory. The `fingerprint` identifies its inputs and rules."""

    warehouse: Warehouse
    number: int
    fingerprint: str

    @classmethod
    def latest(cls, warehouse: Warehouse) -> "Run | None":
        """Return the most recently started run, or None if there are no runs."""
        for name in files.list_numbered_names_descending(
            warehouse.spark, warehouse.path(_RUN_LOG_FOLDER)
        ):
            number, fingerprint = name.split("-")
            return cls(warehouse, int(number), fingerprint)
        return None

    @classmethod
    def resume_or_start(cls, warehouse: Warehouse, fingerprint: str) -> "Run":
        """Resume the latest run if it is unfinished and its fingerprint matches, or start a new one."""
        latest_run = cls.latest(warehouse)
        if (
            latest_run
            and latest_run.fingerprint == fingerprint
            and not latest_run.is_finished
        ):
            return latest_run
        run = cls(warehouse, latest_run.number + 1 if latest_run else 1, fingerprint)
        run.mark_done("start")
        return run

    @property
    def is_finished(self) -> bool:
        """Whether the run has completed."""
        return self.is_done(_FINISHED)

    def finish(self) -> None:
        """Mark the run as complete, so that the next one starts from scratch."""
        self.mark_done(_FINISHED)

    def is_done(self, stage: str) -> bool:
        """Return whether this run has completed the stage."""
        return files.exists(self.warehouse.spark, self._marker(stage))

    def mark_done(self, stage: str) -> None:
        """Mark the stage as complete for this run."""
        files.touch(self.warehouse.spark, self._marker(stage))

    def _marker(self, stage: str) -> str:
        return self.warehouse.path(
            _RUN_LOG_FOLDER, f"{self.number:08d}-{self.fingerprint}", f"{stage}.done"
        )
