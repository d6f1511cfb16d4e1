"""Job-level exceptions. Invalid rows never raise; they are reported as data."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Problem(NamedTuple):
    problem: str
    target_column: str | None = None
    detail: str | None = None

    def __str__(self) -> str:
        column = f" for {self.target_column}" if self.target_column else ""
        detail = f" ({self.detail})" if self.detail else ""
        return self.problem.replace("_", " ") + column + detail


class Rejected(ValueError):
    """Raised when a job is rejected before making any changes."""

    def __init__(self, subject: str, problems: Iterable[Problem]):
        self.problems = list(problems)
        super().__init__(
            f"{subject} is rejected: " + "; ".join(map(str, self.problems))
        )


def raise_if_problems(subject: str, problems: Iterable[Problem]) -> None:
    if problem_list := list(problems):
        raise Rejected(subject, problem_list)


class ConcurrentModificationError(RuntimeError):
    """Raised when a table changed after a job read it. The job's result is not published."""
