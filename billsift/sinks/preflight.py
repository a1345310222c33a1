"""Preflight checks that verify all sinks exist before a run writes any output."""

from collections.abc import Mapping
from typing import Protocol


class Sink(Protocol):
    """An output destination that must exist before it is written to."""

    def exists(self) -> bool:
        """Return whether the sink exists, without creating it."""


class MissingSinkError(LookupError):
    """Raised when required topics or tables do not exist; ``missing`` holds their names."""

    def __init__(self, *missing: str):
        super().__init__(f"does not exist: {', '.join(missing)}")
        self.missing = missing


def require_sinks(sinks: Mapping[str, Sink]) -> None:
    """Check that all sinks exist, raising ``MissingSinkError`` with every missing name."""
    if missing := [name for name, sink in sinks.items() if not sink.exists()]:
        raise MissingSinkError(*missing)
