"""Per-value Python flattening of one fee-rule condition.

This is the plain-Python form of the route flattening, written the way a user
would write a per-value function for ``apply_column``: it takes one condition
text and returns the eight route fields. It parses the text as JSON (never as
code), accepting single-quoted strings as the native parser does.
"""

from __future__ import annotations

import json

from haulage.functions.conditions import (CARRIER_CODE_TAG, CARRIER_TAG, CITY_DISTRICTS_MARKER,
                                          END_ADDRESS_TAG, FEE_TYPE_TAG, MISSING, ROUTE_TAGS,
                                          START_ADDRESS_TAG)


def _double_quoted(text: str) -> str:
    """Rewrite single-quoted JSON strings as double-quoted ones."""
    out: list[str] = []
    quote = None
    i, n = 0, len(text)
    while i < n:
        ch = text[i]
        if quote is None:
            if ch in ("'", '"'):
                quote = ch
                out.append('"')
            else:
                out.append(ch)
        elif ch == "\\" and i + 1 < n:
            nxt = text[i + 1]
            out.append("'" if (quote == "'" and nxt == "'") else ch + nxt)
            i += 1
        elif ch == quote:
            quote = None
            out.append('"')
        elif ch == '"':
            out.append('\\"')
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def parse_condition_text(text: str | None) -> list[dict] | None:
    """The condition as a list of objects, or None when it is not one."""
    if text is None:
        return None
    try:
        value = json.loads(_double_quoted(text))
    except ValueError:
        return None
    if not isinstance(value, list) or not all(isinstance(obj, dict) for obj in value):
        return None
    return value


def render_value(value) -> str | None:
    """A JSON value as text: strings as decoded, others as their JSON text."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _carries(obj: dict, tag: str) -> bool:
    return any(isinstance(v, str) and v == tag for v in obj.values())


def flatten_condition(text: str | None) -> tuple[str, ...]:
    """Eight route fields of one condition, 'Miss' where there is no value."""
    objects = parse_condition_text(text)
    deciding: dict[str, dict] = {}
    for obj in objects or ():
        for tag in ROUTE_TAGS:
            if _carries(obj, tag):
                deciding[tag] = obj

    def payload(tag: str) -> str | None:
        obj = deciding.get(tag)
        return None if obj is None else render_value(obj.get("value"))

    end = payload(END_ADDRESS_TAG)
    province = city = region = last = None
    if end is not None:
        parts = end.split(",")
        province = parts[0]
        city = parts[1] if len(parts) > 1 else None
        last = parts[-1]
        region = city if CITY_DISTRICTS_MARKER in last else last
    fields = (payload(START_ADDRESS_TAG), province, city, region, last,
              payload(FEE_TYPE_TAG), payload(CARRIER_TAG), payload(CARRIER_CODE_TAG))
    return tuple(MISSING if f is None else f for f in fields)
