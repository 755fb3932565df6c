"""Pure Python reference implementations of logic that SQL cannot express. Slow, but easy to verify."""

import gzip
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

MALFORMED = object()
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d\d/\d\d/\d{4}": "%m/%d/%Y",
    r"\d\d-\w{3}-\d{4}": "%d-%b-%Y",
}


class _RawJsonObject(list):
    """Key-value pairs of a JSON object, not yet checked for duplicate keys."""


def _try_parse_json(text: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            text or "",
            object_pairs_hook=_RawJsonObject,
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        return MALFORMED


def _validate_unique_keys(value: object) -> object:
    if not isinstance(value, list):
        return value
    pairs = value if isinstance(value, _RawJsonObject) else list(enumerate(value))
    members = {key: _validate_unique_keys(child) for key, child in pairs}
    if len(members) < len(pairs) or MALFORMED in members.values():
        return MALFORMED
    return members if isinstance(value, _RawJsonObject) else list(members.values())


def parse(text: str | None) -> object:
    """Parse exactly one strict JSON document. Return ``MALFORMED`` if it is invalid or has duplicate keys."""
    return _validate_unique_keys(_try_parse_json(text))


def parse_file_records(body: str, multiline: bool) -> Iterator[object]:
    """Yield a file's parsed records in order. A duplicate key invalidates only the record containing it."""
    for document in [body] if multiline else body.split("\n"):
        if document.strip(" \t\r\n"):
            value = _try_parse_json(document)
            yield from map(
                _validate_unique_keys, value if type(value) is list else [value]
            )


def parse_content_records(content: bytes) -> list[object] | None:
    """Parse a file's records, detecting its JSON layout and compression. Return None if it is unreadable."""
    try:
        text = (
            (gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content)
            .decode()
            .removeprefix("\ufeff")
        )
    except (OSError, EOFError, zlib.error, UnicodeError):
        return None
    multiline = _try_parse_json(text) is not MALFORMED
    lines = [line for line in text.split("\n") if line.strip(" \t\r")]
    if not multiline and lines and _try_parse_json(lines[0]) is MALFORMED:
        return None
    return list(parse_file_records(text, multiline))


def get_nested_value(value: object, *keys: str) -> object:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def as_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, default=float)


def as_date(value: object) -> date | None:
    for pattern, date_format in _DATE_FORMATS.items():
        if isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII):
            try:
                return datetime.strptime(value, date_format).date()
            except ValueError:
                return None
    return None


def as_amount(value: object, scale: int) -> Decimal | None:
    if isinstance(value, str) and re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value, re.ASCII
    ):
        value = Decimal(value)
    if (
        isinstance(value, bool)
        or not isinstance(value, int | Decimal)
        or not -(10**30) < value < 10**30
    ):
        return None
    rounded = Decimal(value).quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=60)
    )
    return rounded if abs(rounded) < 10 ** (18 - scale) else None


def parse_line_item(text: str | None) -> dict:
    """Parse a raw record into the fourteen line item fields."""
    record = parse(text)
    string_fields = (
        "account_id",
        "cloud_vendor",
        "service",
        "region",
        "resource_id",
        "usage_type",
        "unit",
        "currency",
    )
    return {
        "usage_date": as_date(get_nested_value(record, "usage_date")),
        "usage_qty": as_amount(get_nested_value(record, "usage_qty"), 4),
        "cost_usd": as_amount(get_nested_value(record, "cost_usd"), 6),
        **{name: as_text(get_nested_value(record, name)) for name in string_fields},
        **{
            name: as_text(get_nested_value(record, "tags", name))
            for name in ("team", "env", "app")
        },
    }


def drill_down_spikes(lines: list[dict]) -> Iterator[tuple]:
    """Yield the greedy drill-down steps for each cost spike."""
    lines = [
        line
        for line in lines
        if line["usage_date"] is not None and line["cost_usd"] is not None
    ]
    dates = sorted({line["usage_date"] for line in lines})
    for index, usage_date in enumerate(dates[1:], 1):
        baseline_dates = dates[max(0, index - 7) : index]
        weights = {usage_date: Fraction(1)} | dict.fromkeys(
            baseline_dates, Fraction(-1, len(baseline_dates))
        )
        weighted_costs = [
            (line, Fraction(line["cost_usd"]) * weights[line["usage_date"]])
            for line in lines
            if line["usage_date"] in weights
        ]
        baseline_avg = -sum(
            cost for line, cost in weighted_costs if line["usage_date"] != usage_date
        )
        total_excess = sum(cost for _, cost in weighted_costs)
        if baseline_avg > 0 and total_excess >= baseline_avg * Fraction(7, 10):
            yield from (
                (usage_date, *step)
                for step in _drill_down_steps(weighted_costs, total_excess)
            )


def _drill_down_steps(
    weighted_costs: list[tuple[dict, Fraction]], total_excess: Fraction
) -> Iterator[tuple]:
    remaining_dimensions = {
        "account_id",
        "app",
        "env",
        "region",
        "service",
        "team",
        "usage_type",
    }
    for step_no in range(1, 8):
        excesses: Counter = Counter()
        for line, cost in weighted_costs:
            for column in remaining_dimensions:
                if line.get(column) is not None:
                    excesses[column, line[column]] += cost
        if not excesses or 2 * max(excesses.values()) < total_excess:
            return
        column, value = min(excesses, key=lambda key: (-excesses[key], key))
        yield step_no, column, value, float(excesses[column, value])
        weighted_costs = [
            (line, cost) for line, cost in weighted_costs if line.get(column) == value
        ]
        remaining_dimensions.remove(column)
