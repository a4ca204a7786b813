"""Rate limiting, retries and outage handling for calls to a remote tariff service.

A failure can be caused by the request or by the service, and only request failures may be recorded.
To distinguish them, the caller resends a previously successful request as a health check. If that
also fails, the service is down.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import Any

from covermill.errors import TariffOutageError

Record = Mapping[str, Any]
TariffResponse = Record | Exception

# A tariff takes a batch of records and returns, for each in order, an exception or a mapping with
# `premium_ht`, `premium_ttc` and any other fields. It may receive a record more than once.
Tariff = Callable[[Sequence[Record]], Sequence[TariffResponse]]


class TariffUnavailable(ConnectionError):
    """Raised by a tariff that is down or overloaded, with an optional `retry_after` in seconds."""

    def __init__(
        self, message: str = "the tariff is unavailable", retry_after: float = 0
    ) -> None:
        super().__init__(message)
        self.retry_after = retry_after


@dataclass(frozen=True)
class Pacing:
    """Rate limit and retry settings for tariff calls. Durations are in seconds.

    `calls_per_second` is shared across all callers. After a failure, a caller backs off for up to
    `first_wait`, doubling on each further failure up to `longest_wait`. It gives up on a batch once
    the `patience` timeout expires. A request that times out or loses its connection while the
    tariff is otherwise healthy is tried up to `attempts` times.
    """

    calls_per_second: float | None = None
    first_wait: float = 0.2
    longest_wait: float = 30.0
    patience: float = 600.0
    attempts: int = 3

    def __post_init__(self) -> None:
        rate = 1 if self.calls_per_second is None else self.calls_per_second
        if min(rate, self.first_wait, self.longest_wait, self.attempts) <= 0:
            raise ValueError("The rate, the waits and the attempts must be positive")


class RateLimitedCaller:
    """A tariff client for one of the `callers` tasks that share the rate limit."""

    def __init__(self, tariff: Tariff, pacing: Pacing, callers: int = 1) -> None:
        self._tariff, self._pacing = tariff, pacing
        self._interval = (
            callers / pacing.calls_per_second if pacing.calls_per_second else 0.0
        )
        # Delay the first call, since the previous task may have just made one.
        self._next_call = time.monotonic() + self._interval
        self._priced_before: str | None = None
        self._grace_ends = self._next_call + min(
            pacing.longest_wait, pacing.patience / 2
        )

    def ask(self, payloads: Sequence[str]) -> list[TariffResponse]:
        """Return one response per JSON payload, or raise `TariffOutageError` on a lasting outage.

        If a whole batch fails while the tariff is healthy, its requests are retried individually.
        """
        results, delays = {}, self._waits()
        pending, attempts_left = dict(enumerate(payloads)), self._pacing.attempts
        while pending:
            responses, call_failed = self._call(list(pending.values()))
            results |= zip(pending, responses, strict=True)
            retryable = {
                i: payload
                for i, payload in pending.items()
                if _is_transient(results[i])
            }
            all_failed = all(isinstance(response, Exception) for response in responses)
            ambiguous_failures = (
                pending
                if call_failed or (all_failed and self._priced_before)
                else retryable
            )
            if ambiguous_failures and self._sit_out_outage(
                list(ambiguous_failures.values()), delays
            ):
                pending = ambiguous_failures
            elif retryable and attempts_left > 1:
                pending, attempts_left = retryable, attempts_left - 1
                self._postpone(next(delays))
            else:
                if call_failed and len(pending) > 1:
                    results |= {
                        i: self.ask([payload])[0] for i, payload in pending.items()
                    }
                break
        return list(results.values())

    def _sit_out_outage(
        self, failed_payloads: Sequence[str], delays: Iterator[float]
    ) -> bool:
        """Probe with single requests until the tariff is healthy, and return whether it was down.

        Until a request has succeeded, the failed payloads serve as probes in round-robin order, and
        a single one is inconclusive. In that state, any call-level error counts as an outage, but
        only during a short grace period.
        """
        was_down, known_good = False, self._priced_before
        if known_good or len(failed_payloads) > 1:
            for probe in cycle([known_good] if known_good else failed_payloads):
                (response,), call_failed = self._call([probe])
                any_error_is_outage = known_good or (
                    call_failed and time.monotonic() < self._grace_ends
                )
                if not (
                    isinstance(response, Exception)
                    if any_error_is_outage
                    else _is_transient(response)
                ):
                    break
                was_down = True
                self._postpone(next(delays))
        return was_down

    def _call(self, payloads: Sequence[str]) -> tuple[list[TariffResponse], bool]:
        """Make one rate-limited call and return its responses and whether the whole call failed."""
        if (delay := self._next_call - time.monotonic()) > 0:
            time.sleep(delay)
        self._postpone(self._interval)
        try:
            responses, call_failed = (
                list(self._tariff(list(map(json.loads, payloads)))),
                False,
            )
            if len(responses) != len(payloads):
                counts = f"{len(responses)} answers to {len(payloads)} requests"
                raise ValueError(f"the tariff gave {counts}")
        except Exception as error:
            responses, call_failed = [error] * len(payloads), True
        for payload, response in zip(payloads, responses, strict=True):
            if not isinstance(response, Exception):
                self._priced_before = payload
            elif _is_transient(response):
                self._postpone(getattr(response, "retry_after", 0))
        return responses, call_failed

    def _postpone(self, seconds: float) -> None:
        self._next_call = max(self._next_call, time.monotonic() + seconds)

    def _waits(self) -> Iterator[float]:
        """Yield exponential backoff delays, with jitter so that callers don't all retry at once."""
        delay = self._pacing.first_wait
        deadline = time.monotonic() + self._pacing.patience
        while time.monotonic() < deadline:
            yield random.uniform(delay / 2, delay)
            delay = min(2 * delay, self._pacing.longest_wait)
        raise TariffOutageError(
            f"The tariff was down for over {self._pacing.patience:g} seconds"
        )


def _is_transient(answer: TariffResponse) -> bool:
    """Check for `OSError`, which covers lost connections, timeouts and common HTTP client errors."""
    return isinstance(answer, OSError)
