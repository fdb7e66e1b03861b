"""A brute-force, Spark-free statement of how a message body is parsed, used
to check the Spark parse row by row."""

import json

from strata.functions.payload import PAYLOAD_FIELDS


# Spellings of non-numeric doubles accepted in double fields.
NON_NUMERIC = {
    "NaN": float("nan"),
    "Infinity": float("inf"),
    "+Infinity": float("inf"),
    "+INF": float("inf"),
    "-Infinity": float("-inf"),
    "-INF": float("-inf"),
}


def decode(body: bytes | None) -> str | None:
    """UTF-8 with every invalid byte replaced by U+FFFD."""
    if body is None:
        return None
    out, i = [], 0
    while i < len(body):
        for size in (1, 2, 3, 4):
            try:
                out.append(body[i : i + size].decode("utf-8"))
                i += size
                break
            except UnicodeDecodeError:
                continue
        else:
            out.append("�")
            i += 1
    return "".join(out)


def parse(body: bytes | None) -> dict:
    """Field name to parsed value under the payload rules."""
    empty = {name: None for name, _ in PAYLOAD_FIELDS}
    text = decode(body)
    if text is None:
        return empty
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return empty
    if not isinstance(value, dict):
        return empty
    out = {}
    for name, dtype in PAYLOAD_FIELDS:
        x = value.get(name)
        kind = dtype.simpleString()
        if x is None:
            out[name] = None
        elif kind == "string":
            if isinstance(x, str):
                out[name] = x
            elif isinstance(x, bool):
                out[name] = "true" if x else "false"
            elif isinstance(x, (int, float)):
                out[name] = repr(x)
            else:
                out[name] = json.dumps(x, separators=(",", ":"))
        elif kind in ("int", "bigint"):
            limit = 2**31 if kind == "int" else 2**63
            ok = isinstance(x, int) and not isinstance(x, bool) and -limit <= x < limit
            out[name] = x if ok else None
        elif isinstance(x, str):
            # Non-numeric number names are accepted in double fields.
            out[name] = NON_NUMERIC.get(x)
        else:
            ok = isinstance(x, (int, float)) and not isinstance(x, bool)
            out[name] = float(x) if ok else None
    return out
