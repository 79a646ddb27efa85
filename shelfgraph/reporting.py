"""Run metrics and stage timings, logged to the ``shelfgraph`` logger."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger("shelfgraph")


def log_metrics(subject: str, **figures) -> None:
    """Log named metrics, exposing them to handlers as a dict in the log record's ``figures`` attribute."""
    message = ", ".join(f"{name}={value}" for name, value in figures.items())
    logger.info("%s: %s", subject, message, extra={"figures": figures})


class Stopwatch:
    """Records wall-clock seconds per named stage; stages may overlap."""

    def __init__(self) -> None:
        self._started = time.perf_counter()
        self._seconds: dict[str, float] = {}

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Time a ``with`` block or, as a decorator, a function."""
        start_time = time.perf_counter()
        yield
        self._seconds[name] = round(time.perf_counter() - start_time, 3)

    def with_total(self) -> dict[str, float]:
        """Return the completed stage durations and the ``total`` time since the stopwatch was created."""
        return self._seconds | {"total": round(time.perf_counter() - self._started, 3)}
