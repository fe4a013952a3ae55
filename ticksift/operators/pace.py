"""When to make the calls of a task: one after another, or under one limit that all tasks share.

Under a limit, the tasks of a stage run at the same time and meet every second. Each
says how many keys it could call for now, and the next second's calls are dealt out
among them. A task that is done, or whose keys must wait, leaves its share to the others.
"""

from __future__ import annotations

import heapq
import json
import time
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

from pyspark import BarrierTaskContext

# Seconds between two meetings.
STRETCH = 1.0


class AskedToWait(Exception):
    """Raised by a service that wants the same question again after some seconds."""

    def __init__(self, seconds: float = 0.0):
        super().__init__(f"wait {seconds} s")
        self.seconds = seconds


class Later(NamedTuple):
    """Instead of an answer: call again after some seconds, as the given try."""

    seconds: float
    tries: int


def in_turn(keys: Iterable, call: Callable[[Any, int], Any]) -> Iterator:
    """The answer for each key, without a limit; ``call`` gets the key and the number of the try."""
    for key in keys:
        answer = call(key, 1)
        while isinstance(answer, Later):
            time.sleep(answer.seconds)
            answer = call(key, answer.tries)
        yield answer


def shares(calls: int, ready: list[int]) -> list[int]:
    """Deal ``calls`` out evenly, none to a task beyond what it is ready for, none wasted while another could use it."""
    dealt = [0] * len(ready)
    while calls and dealt != ready:
        open_ = [i for i, n in enumerate(ready) if dealt[i] < n][:calls]
        each = calls // len(open_)
        for i in open_:
            more = min(each, ready[i] - dealt[i])
            dealt[i], calls = dealt[i] + more, calls - more
    return dealt


def under_limit(keys: Iterable, call: Callable[[Any, int], Any], per_second: float) -> Iterator:
    """As ``in_turn``, but all tasks of the barrier stage together start at most ``per_second`` calls per second.

    Repeated calls count as well. What is not used in one second is not made up
    for later. Below one call per second, the tasks meet that much less often.
    """
    context, stretch = BarrierTaskContext.get(), max(STRETCH, 1 / per_second)
    calls, turn = max(1, int(per_second * stretch)), 0
    waiting = [(0.0, place, 1, key) for place, key in enumerate(keys)]
    while True:
        now = time.monotonic()
        told = context.allGather(json.dumps([len(waiting), sum(at <= now for at, *_ in waiting)]))
        began = time.monotonic()
        left, ready = zip(*map(json.loads, told))
        if not any(left):
            return
        # A remainder goes to other tasks each time.
        first = turn % len(ready)
        dealt = shares(calls, [*ready[first:], *ready[:first]])
        mine, turn = dealt[context.partitionId() - first], turn + 1
        for made in range(mine):
            time.sleep(max(0.0, began + made * stretch / mine - time.monotonic()))
            _, place, tries, key = heapq.heappop(waiting)
            answer = call(key, tries)
            if isinstance(answer, Later):
                heapq.heappush(waiting, (time.monotonic() + answer.seconds, place, answer.tries, key))
            else:
                yield answer
        time.sleep(max(0.0, began + stretch - time.monotonic()))
