"""Step execution and state tracking for a single job run."""

import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target

from matchmart.storage.files import HadoopDirectory
from matchmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STARTED = "started"
DONE = "done"
FAILED = "failed"

# Ordered mapping of step name to action. Each step depends on the preceding ones.
StepChain = Mapping[str, Callable[[], None]]


class Run:
    """A job run whose writes are all timestamped with its ``time`` (UTC; defaults to now).

    Steps are idempotent, so an interrupted run can be restarted safely. With ``resume`` and
    the same ``time``, steps already recorded as done are skipped.
    """

    def __init__(
        self, warehouse: Warehouse, time: datetime | None = None, resume: bool = False
    ):
        self.warehouse = warehouse
        self.time = time or datetime.now(UTC)
        if self.time.tzinfo:
            self.time = self.time.astimezone(UTC).replace(tzinfo=None)
        self.resume = resume
        self._path = f"{warehouse.root}/runs/{self.time:%Y%m%dT%H%M%S.%f}"

    def states(self) -> dict[str, str]:
        """Return the latest recorded state of every step that has been started."""
        steps = HadoopDirectory(self.warehouse.spark, self._path).names()
        return {step: state for step in steps for state in self.history(step)[-1:]}

    def history(self, step: str) -> list[str]:
        """Return all recorded states of a step, oldest first."""
        return [file_name.split(".")[1] for file_name in self._journal(step).names()]

    def record(self, step: str, state: str) -> None:
        self._journal(step).create(f"{len(self.history(step)):06d}.{state}")
        log.info("run %s: %s %s", self.time, step, state)

    def step(self, name: str, action: Callable[[], None]) -> None:
        if self.resume and self.history(name)[-1:] == [DONE]:
            return
        self.record(name, STARTED)
        try:
            action()
        except Exception as error:
            self.record(name, FAILED)
            error.add_note(f"in step {name}")
            raise
        self.record(name, DONE)

    def side_by_side(self, *chains: StepChain, only: Collection[str]) -> None:
        """Run the chains concurrently on the cluster, executing the steps named in ``only``.

        A failure stops only its own chain. Once the others finish, all failures are raised together.
        """

        def run_chain(chain: StepChain) -> None:
            for name, action in chain.items():
                if name in only:
                    self.step(name, action)

        spark = self.warehouse.spark
        with ThreadPoolExecutor(len(chains)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(run_chain), chain)
                for chain in chains
            ]
        if failures := [error for future in futures if (error := future.exception())]:
            raise ExceptionGroup(f"the run of {self.time} failed", failures)

    def _journal(self, step: str) -> HadoopDirectory:
        return HadoopDirectory(self.warehouse.spark, f"{self._path}/{step}")


def validate_step_names(names: Collection[str], valid_names: Collection[str]) -> None:
    """Raise ``ValueError`` for unknown step names, which would otherwise silently select nothing."""
    if unknown_names := sorted(set(names) - set(valid_names)):
        raise ValueError(
            f"unknown steps {unknown_names}; choose from {list(valid_names)}"
        )
