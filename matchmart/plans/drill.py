"""Fault injection for checking that an interrupted run recovers on restart."""

from collections.abc import Callable, Sequence
from datetime import datetime

from matchmart.plans.run import DONE, Run
from matchmart.storage.warehouse import Warehouse


class InjectedFailure(Exception):
    """Raised to simulate a failure during a run."""


class FaultInjectingRun(Run):
    """A run that fails after a given step writes its table but before the step is marked done."""

    def __init__(self, warehouse: Warehouse, time: datetime, stop_at: str):
        super().__init__(warehouse, time, resume=True)
        self.stop_at = stop_at

    def record(self, step: str, state: str) -> None:
        if (step, state) == (self.stop_at, DONE):
            raise InjectedFailure(step)
        super().record(step, state)


def run_with_injected_failures(
    job: Callable[[Run], None],
    warehouse: Warehouse,
    time: datetime,
    failure_steps: Sequence[str],
) -> None:
    """Fail the job once at each of ``failure_steps``, then resume it to completion.

    Each attempt reopens the warehouse, so recovery relies only on persisted state.
    """
    for step in failure_steps:
        try:
            job(
                FaultInjectingRun(
                    Warehouse(warehouse.spark, warehouse.root), time, step
                )
            )
        except* InjectedFailure:
            pass
        else:
            raise RuntimeError(f"the job never reached step {step}")
    job(Run(Warehouse(warehouse.spark, warehouse.root), time, resume=True))
