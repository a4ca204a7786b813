"""Tests for a single caller's rate limiting and retries, using stub tariffs and a fake clock."""

from __future__ import annotations

import json
import random
from itertools import pairwise
from types import SimpleNamespace

import pytest

from covermill.errors import TariffOutageError
from covermill.operators import pacing
from covermill.operators.pacing import RateLimitedCaller, Pacing, TariffUnavailable
from covermill.operators.pricing import per_request


@pytest.fixture
def clock(monkeypatch):
    clock = SimpleNamespace(now=0.0, calls=[], monotonic=lambda: clock.now)
    clock.sleep = lambda seconds: setattr(clock, "now", clock.now + seconds)
    monkeypatch.setattr(pacing, "time", clock)
    return clock


def price_all_chunks(clock, tariff, num_chunks, policy=Pacing(), callers=1):
    """Return responses for chunks of 18 numbered requests, simulating 0.1s of latency per call."""

    def timed_tariff(records):
        clock.calls.append((clock.now, len(records)))
        clock.sleep(0.1)
        return tariff(records)

    caller = RateLimitedCaller(timed_tariff, policy, callers)
    payloads = map(json.dumps, range(18 * num_chunks))
    return [
        response
        for chunk in zip(*[payloads] * 18, strict=True)
        for response in caller.ask(chunk)
    ]


def test_rate_limit_is_shared_across_callers(clock):
    price_all_chunks(clock, list, 5, Pacing(calls_per_second=2), callers=4)
    assert [timestamp for timestamp, _ in clock.calls] == pytest.approx(
        [2, 4, 6, 8, 10]
    )


@pytest.mark.parametrize(
    ("begins", "error"),
    [(0, TimeoutError), (0.25, ConnectionError), (0.25, RuntimeError)],
)
@pytest.mark.parametrize("one_by_one", [False, True])
def test_recovers_from_outage_with_few_probes_and_no_data_loss(
    clock, begins, error, one_by_one
):
    def tariff(payload):
        if begins <= clock.now < 60:
            raise error
        return payload

    assert price_all_chunks(
        clock, per_request(tariff) if one_by_one else tariff, 5
    ) == list(range(90))
    sizes = [size for _, size in clock.calls]
    assert sizes.count(18) == 6 and sizes.count(1) == len(sizes) - 6 < 15


@pytest.mark.parametrize(("seconds", "failures"), [(10, 0), (10_000, 36)])
def test_startup_errors_are_retried_during_grace_period(clock, seconds, failures):
    def slow_start_tariff(records):
        if clock.now < seconds:
            raise RuntimeError
        return records

    assert (
        sum(
            isinstance(response, Exception)
            for response in price_all_chunks(clock, slow_start_tariff, 2)
        )
        == failures
    )
    assert clock.now < 90


def test_respects_retry_after(clock):
    def overloaded_tariff(records):
        if len(clock.calls) == 2:
            raise TariffUnavailable(retry_after=45)
        return records

    assert price_all_chunks(clock, overloaded_tariff, 3) == list(range(54))
    assert max(b - a for (a, _), (b, _) in pairwise(clock.calls)) == pytest.approx(45.1)


def test_retries_transient_connection_errors(clock):
    rng = random.Random(1)

    def flaky_tariff(records):
        if rng.random() < 0.2:
            raise ConnectionResetError
        return records

    assert price_all_chunks(clock, flaky_tariff, 100) == list(range(1800))


def test_persistent_timeout_fails_only_affected_request(clock):
    def timeout_tariff(records):
        if 0 in records:
            raise TimeoutError
        return records

    first, *others = price_all_chunks(clock, timeout_tariff, 2)
    assert isinstance(first, TimeoutError) and others == list(range(1, 36))
    assert clock.now < 30


def test_rejected_requests_are_not_treated_as_outage(clock):
    responses = price_all_chunks(
        clock, per_request(lambda request_id: 1 / (request_id < 18)), 3
    )
    assert [type(response) for response in responses[18:]] == [ZeroDivisionError] * 36
    assert len(clock.calls) == 5


def test_raises_when_outage_exceeds_timeout(clock):
    with pytest.raises(TariffOutageError):
        price_all_chunks(
            clock,
            lambda records: [TimeoutError()] * len(records),
            1,
            Pacing(patience=100),
        )
    assert 100 < clock.now < 140


@pytest.mark.parametrize("option", ["calls_per_second", "first_wait", "attempts"])
def test_rejects_invalid_rate_limit_policy(option):
    with pytest.raises(ValueError):
        Pacing(**{option: 0})
