"""Limit concurrent model fits with one resource budget shared by all threads in the application."""

from bisect import insort
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from threading import Condition


class FitQueue:
    """Schedules fits longest-job-first, admitting them while their resource shares sum to at most 1.

    Starting all fits at once causes contention for cores and cache, which slows the longest fit and therefore
    the whole study.
    """

    def __init__(self):
        self._changed = Condition()
        self._tickets = count()
        self._waiting: list[tuple[float, int]] = []
        self._running: dict[tuple[float, int], float] = {}

    @contextmanager
    def turn(self, share: float, estimated_duration: float) -> Iterator[None]:
        """Block until ``share`` of the budget is free and hold it until exit. A share above 1 runs exclusively."""
        ticket = -estimated_duration, next(self._tickets)

        def can_start() -> bool:
            return self._waiting[0] == ticket and (
                not self._running or sum(self._running.values()) + share <= 1
            )

        with self._changed:
            insort(self._waiting, ticket)
            try:
                self._changed.wait_for(can_start)
                self._running[ticket] = share
            finally:
                self._waiting.remove(ticket)
                self._changed.notify_all()
        try:
            yield
        finally:
            with self._changed:
                del self._running[ticket]
                self._changed.notify_all()
