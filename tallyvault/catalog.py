"""Registry of jobs by name. A job is a public function of a module in ``tallyvault.plans``."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyvault.plans import (
    allocation,
    balances,
    capacity,
    estimates,
    experiment,
    exploration,
    live,
    loads,
    nodes,
    reports,
    scenarios,
    transactions,
)

TOPICS = (
    loads,
    reports,
    scenarios,
    nodes,
    transactions,
    balances,
    allocation,
    capacity,
    experiment,
    estimates,
    live,
    exploration,
)


@dataclass(frozen=True)
class Job:
    """A job's ``(spark, data_dir)`` function and its optional SQL equivalent."""

    name: str
    topic: str
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the job function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def settings(self) -> list[str]:
        """The names of the job's configurable settings (its keyword-only parameters)."""
        parameters = inspect.signature(self.run).parameters.values()
        return [param.name for param in parameters if param.kind is param.KEYWORD_ONLY]

    @property
    def stores_tables(self) -> bool:
        """Whether the job writes its own tables to ``out_dir``."""
        return "out_dir" in inspect.signature(self.run).parameters


JOBS = {
    name: Job(
        name,
        module.__name__.rpartition(".")[2],
        fn,
        getattr(module, f"{name.upper()}_SQL", None),
    )
    for module in TOPICS
    for name, fn in vars(module).items()
    if inspect.isfunction(fn)
    and fn.__module__ == module.__name__
    and not name.startswith("_")
}
