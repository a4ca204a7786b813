"""Batch pricing of risks with a user-supplied tariff."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covermill.functions.columns import alias_expressions, quoted
from covermill.functions.conditions import all_matches
from covermill.functions.numbers import finite_or_null
from covermill.operators.pacing import (
    TariffResponse,
    RateLimitedCaller,
    Pacing,
    Record,
    Tariff,
)
from covermill.schemas import PRICING_REQUESTS, Schema, to_ddl, require_columns

# The request ID and preparation note are internal, so they are excluded from the payload.
PAYLOAD_COLUMNS = tuple(
    name for name in PRICING_REQUESTS if name not in ("request_id", "prep_note")
)
CHUNK_SIZE = 18

_PREMIUM_FIELDS = {"premium_ht": "double", "premium_ttc": "double"}

# The mock tariff's annual base premium per package, and its additional response fields.
_MOCK_BASE_PREMIUMS = {"RC": 400, "RC+": 520, "TR": 740}
MOCK_TARIFF_FIELDS: Schema = {"pp_rc": "double", "pp_bdg": "double", "pp_dom": "double"}


def normalize_missing_values(requests: DataFrame) -> DataFrame:
    """Replace NaN, infinity and the string "nan" with null in every column."""
    return requests.select(
        *alias_expressions(
            {name: _null_if_missing(requests, name) for name in requests.columns}
        )
    )


def build_json_payloads(
    requests: DataFrame,
    passthrough_cols: Sequence[str] = ("request_id",),
    columns: Sequence[str] = PAYLOAD_COLUMNS,
) -> DataFrame:
    """Return `passthrough_cols` and each request's JSON `payload`, with its key count and names.

    Missing values (null, NaN, infinity or the string "nan") are omitted from the payload.
    """
    require_columns(
        requests.columns, [*passthrough_cols, *columns], "The pricing requests"
    )
    fields = {name: _null_if_missing(requests, name) for name in sorted(columns)}
    field_names = all_matches(
        {name: F.isnotnull(value) for name, value in fields.items()}
    )
    return requests.select(
        *passthrough_cols,
        F.to_json(
            F.struct(*alias_expressions(fields)), {"ignoreNullFields": "true"}
        ).alias("payload"),
        F.array_size(field_names).alias("n_fields"),
        field_names.alias("field_names"),
    )


def batch_price(
    payloads: DataFrame,
    tariff: Tariff,
    chunk_size: int = CHUNK_SIZE,
    fields: Schema | None = None,
    rate_limit: Pacing = Pacing(),
    max_callers: int | None = None,
    pause_seconds: float = 0.0,
) -> DataFrame:
    """Price each row, replacing its `payload` with the tariff's response.

    Adds `ok`, the two premiums, a typed column for each additional response field in `fields`, the
    full JSON response in `answer` (to preserve undeclared fields), and an error `message`.

    Requests are sent in chunks. A failed request is recorded without stopping the others. Missing
    or non-finite premiums and fields of the wrong type count as failures. Tariff outages do not:
    they are retried according to `rate_limit`.

    Each partition acts as one caller, and partitions are coalesced to `max_callers` without a
    shuffle. When streaming, callers sleep for `pause_seconds` before each micro-batch after the
    first.
    """
    if chunk_size < 1:
        raise ValueError("A chunk holds at least one request")
    if max_callers:
        payloads = payloads.coalesce(max_callers)
    elif rate_limit.calls_per_second:
        raise ValueError("A rate is shared among callers, so it needs their number")
    typed_fields = {**_PREMIUM_FIELDS, **(fields or {})}
    result_schema = StructType.fromDDL(
        f"ok boolean, {to_ddl(typed_fields)}, answer string, message string"
    )
    arrow_schema = to_arrow_schema(result_schema)
    dtypes = {name: arrow_schema.field(name).type for name in typed_fields}

    def price_table(table: pa.Table, caller: RateLimitedCaller) -> pa.Table:
        bodies = table["payload"].to_pylist()
        chunks = (
            bodies[start : start + chunk_size]
            for start in range(0, len(bodies), chunk_size)
        )
        rows = [
            _parse_response(response, dtypes)
            for chunk in chunks
            for response in caller.ask(chunk)
        ]
        passthrough = table.drop_columns("payload")
        results = pa.Table.from_pylist(rows, arrow_schema)
        return pa.table(
            passthrough.columns + results.columns,
            passthrough.column_names + results.column_names,
        )

    def price_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if int(TaskContext.get().getLocalProperty("streaming.sql.batchId") or 0):
            time.sleep(pause_seconds)
        caller = RateLimitedCaller(tariff, rate_limit, max_callers or 1)
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            split_index = len(table) - len(table) % chunk_size
            yield from price_table(table[:split_index], caller).to_batches()
            pending = table[split_index:].to_batches()
        if pending:
            yield from price_table(pa.Table.from_batches(pending), caller).to_batches()

    return payloads.mapInArrow(
        price_partition, StructType([*payloads.drop("payload").schema, *result_schema])
    )


def per_request(price: Callable[[Record], Record]) -> Tariff:
    """Wrap a single-record pricing function as a tariff, capturing exceptions per record."""

    def try_price(record: Record) -> TariffResponse:
        try:
            return price(record)
        except Exception as error:
            return error

    return lambda records: [try_price(record) for record in records]


@per_request
def rehearsal_tariff(record: Record) -> Record:
    """Price a record with an offline mock tariff, for dry runs that don't call the carrier."""
    return _build_mock_response(record, 1)


@per_request
def revised_rehearsal_tariff(record: Record) -> Record:
    """Apply the mock tariff with 10% lower base premiums, rejecting drivers with a malus."""
    if record.get("pol_crm_main_driver", 0) > 1:
        raise ValueError("the driver has a malus")
    return _build_mock_response(record, 0.9)


def _null_if_missing(requests: DataFrame, name: str) -> Column:
    value = F.col(quoted(name))
    dtype = requests.schema[name].dataType.simpleString()
    if dtype in ("double", "float"):
        return finite_or_null(value)
    return F.when(value != "nan", value) if dtype == "string" else value


def _build_mock_response(record: Record, base_multiplier: float) -> Record:
    if record.get("package_name") not in _MOCK_BASE_PREMIUMS:
        raise ValueError("the package is unknown")
    if "pol_crm_main_driver" not in record:
        raise ValueError("the bonus-malus coefficient is missing")
    base_premium = base_multiplier * _MOCK_BASE_PREMIUMS[record["package_name"]]
    mileage_factor = 1 + record.get("pol_declared_annual_km", 0) / 100_000
    premium = base_premium * record["pol_crm_main_driver"] * mileage_factor
    return {
        "premium_ht": premium,
        "premium_ttc": 1.25 * premium,
        "pp_rc": 300 * record["pol_crm_main_driver"],
        "pp_bdg": 40 if record.get("opt_glass_breakage") == "Oui" else None,
        "pp_dom": 170 if record.get("opt_damage") == "Oui" else None,
    }


def _parse_response(
    response: TariffResponse, dtypes: Mapping[str, pa.DataType]
) -> dict[str, Any]:
    if not isinstance(response, Exception):
        try:
            if not all(
                math.isfinite(float(response[name])) for name in _PREMIUM_FIELDS
            ):
                raise ValueError("a premium is not finite")
            values = {
                name: _cast_value(response.get(name), dtype)
                for name, dtype in dtypes.items()
            }
            return {
                "ok": True,
                **values,
                "answer": json.dumps(dict(response), default=str),
            }
        except (KeyError, TypeError, ValueError, OverflowError) as error:
            response = error
    return {"ok": False, "message": f"{type(response).__name__}: {response}"}


def _cast_value(value: Any, dtype: pa.DataType) -> Any:
    """Cast a value to its declared type early, so an invalid value fails only its own request."""
    if value is None:
        return None
    return (
        float(value) if pa.types.is_floating(dtype) else pa.scalar(value, dtype).as_py()
    )
