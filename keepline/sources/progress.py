"""Track the completed stages of a long-running job so that a rerun can resume from the first incomplete one."""

from collections.abc import Callable
from datetime import UTC, datetime

from keepline.errors import MissingInputError, UsageError
from keepline.sources import files
from keepline.sources.outputs import Outputs

FINISHED_MARKER = "_FINISHED"


class StageTracker:
    """Tracks one run of a multi-stage job that reads the table at ``source`` and writes to ``outputs``.

    Resuming requires the same source path, source version and ``settings``; a mismatch raises ``UsageError``.
    The version check is skipped if the source has since been deleted.
    """

    def __init__(self, outputs: Outputs, source: str, **settings: object):
        self._outputs, self._history = outputs, ""
        self._inputs = {"source": files.qualify_path(outputs.spark, source), **settings}
        if files.exists(outputs.spark, source):
            self._inputs["source version"] = files.version(outputs.spark, source)

    def finish(self, name: str, run_stage: Callable[[], object]) -> None:
        """Run the next stage, which writes to the directory ``name``, unless a previous run completed it.

        Each marker records the run history up to its stage, so rerunning an upstream stage invalidates it.
        """
        spark = self._outputs.spark
        marker_path = self._outputs.path(name, FINISHED_MARKER)
        stage_history = (
            files.read_text(spark, marker_path)
            if files.exists(spark, marker_path)
            else ""
        )
        if not self._history:
            self._claim_folder(resuming=bool(stage_history))
        if not stage_history.startswith(f"{self._history}{name} "):
            try:
                run_stage()
            except MissingInputError as exc:
                raise MissingInputError(f"Stage {name} cannot run: {exc}") from exc
            stage_history = (
                f"{self._history}{name} finished {datetime.now(UTC).isoformat()}\n"
            )
            files.write_text(spark, marker_path, stage_history)
        self._history = stage_history

    def _claim_folder(self, resuming: bool) -> None:
        if not resuming:
            self._outputs.json("inputs", self._inputs)
        saved_inputs = files.read_json(
            self._outputs.spark, self._outputs.path("inputs.json")
        )
        if changed := [
            name
            for name, value in self._inputs.items()
            if value != saved_inputs.get(name)
        ]:
            raise UsageError(
                f"{self._outputs.folder} holds a run with another {changed[0]}; use a new output folder"
            )
