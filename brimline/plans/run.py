"""Runs the pipeline from raw inputs to audited predictions, and resumes interrupted runs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from brimline.cleaning.raw_data import RawData
from brimline.estimation.ensemble import Ensemble, Learned
from brimline.operators.frames import union_all
from brimline.plans.bronze import land_inputs, read_bronze, validate_required_inputs
from brimline.plans.external import build_external
from brimline.plans.gold import build_gold, build_history
from brimline.plans.model import audit_export, build_predictions
from brimline.plans.silver import build_silver, read_silver
from brimline.sources.datasets import DATASETS
from brimline.sources.files import Journal, MissingTable
from brimline.sources.inputs import Inputs
from brimline.sources.lake import (
    EXTERNAL_FEATURES,
    GATE_REPORT,
    MODEL_READY,
    PREDICTIONS,
    Lake,
)

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "external", "gold", "model", "gate")


@dataclass(frozen=True)
class Run:
    """A six-stage pipeline run for one input folder and lake. Each stage reads upstream outputs.

    A journal in the lake tracks completed stages. Before a stage writes anything, it and all
    downstream stages are invalidated. It is marked complete only after all its outputs are written.
    """

    inputs: Inputs
    lake: Lake
    ensemble: Ensemble = Learned()

    def execute(self, *, from_scratch: bool = False) -> DataFrame:
        """Resume an interrupted run with the same inputs, or otherwise start a full run.

        Returns the quality gate report. Failed checks do not raise here; see ``gate.enforce_gate``.
        """
        state = self._journal.latest()
        finished = state.get("finished", {})
        pending = [index for index, stage in enumerate(STAGES) if stage not in finished]
        if from_scratch or not pending or state.get("inputs") != str(self.inputs):
            pending.append(0)
        if state.get("ensemble") != repr(self.ensemble):
            pending.append(STAGES.index("model"))
        self.execute_stages(STAGES[min(pending) :])
        return self.lake.read(GATE_REPORT)

    def execute_stages(self, stages: Sequence[str]) -> None:
        """Run only the given stages against the current state of the lake."""
        if "bronze" in stages:
            validate_required_inputs(self.inputs)
        run_id = self._journal.latest().get("run", 0) + 1
        for stage in stages:
            state = self._journal.latest() | self._settings_of(stage)
            upstream = STAGES[: STAGES.index(stage)]
            finished = {
                name: n
                for name, n in state.get("finished", {}).items()
                if name in upstream
            }
            self._journal.record(state | {"run": run_id, "finished": finished})
            log.info("Run %d: starting the %s stage", run_id, stage)
            self._execute(stage)
            self._journal.record(
                self._journal.latest() | {"finished": finished | {stage: run_id}}
            )

    def status(self) -> DataFrame:
        """Return each stage's output row count and the ID of the run that completed it."""
        finished = self._journal.latest().get("finished", {})
        return union_all(
            (
                self._output(stage) if stage in finished else self.lake.spark.range(0)
            ).agg(
                lit(stage).alias("stage"),
                lit(finished.get(stage)).cast("int").alias("written_in_run"),
                count("*").alias("output_rows"),
            )
            for stage in STAGES
        )

    @property
    def _journal(self) -> Journal:
        return _get_run_journal(self.lake)

    def _settings_of(self, stage: str) -> dict[str, str]:
        """Return the settings that a resumed run must match to reuse the stage's output."""
        if stage == "bronze":
            return {"inputs": str(self.inputs)}
        return {"ensemble": repr(self.ensemble)} if stage == "model" else {}

    def _execute(self, stage: str) -> None:
        inputs, lake = self.inputs, self.lake
        match stage:
            case "bronze":
                land_inputs(inputs, lake)
            case "silver":
                build_silver(
                    RawData(partial(read_bronze, lake), inputs.distributors), lake
                )
            case "external":
                build_external(inputs, lake)
            case "gold":
                build_gold(inputs.distributors(), lake, build_history(lake))
            case "model":
                build_predictions(lake, self.ensemble)
            case "gate":
                audit_export(lake)

    def _output(self, stage: str) -> DataFrame:
        if stage in ("bronze", "silver"):
            read = read_bronze if stage == "bronze" else read_silver
            return union_all(read(self.lake, dataset).select() for dataset in DATASETS)
        if stage == "model":
            return self.lake.read_csv(PREDICTIONS)
        tables = {
            "external": EXTERNAL_FEATURES,
            "gold": MODEL_READY,
            "gate": GATE_REPORT,
        }
        return self.lake.read(tables[stage])


def require_finished_run(lake: Lake) -> None:
    """Raise ``MissingTable`` unless every stage is complete and up to date with its upstream."""
    finished = _get_run_journal(lake).latest().get("finished", {})
    if pending := [stage for stage in STAGES if stage not in finished]:
        raise MissingTable(
            f"The {pending[0]} stage under {lake.root} is missing; finish the run"
        )


def _get_run_journal(lake: Lake) -> Journal:
    return Journal(lake.folder("runs"))
