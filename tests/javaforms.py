"""Plain-Python statements of the text rules the library implements in
Spark, used as brute-force references in tests."""

from __future__ import annotations

import math
import re

LONG_RE = re.compile(r"[+-]?[0-9]+\Z")
DOUBLE_RE = re.compile(
    r"[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)"
    r"|(?:0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))\Z"
)


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(s: str) -> str:
    a, b = 0, len(s)
    while a < b and ord(s[a]) <= 0x20:
        a += 1
    while b > a and ord(s[b - 1]) <= 0x20:
        b -= 1
    return s[a:b]


def parse_double(s: str):
    core = java_trim(s)
    if not DOUBLE_RE.match(core):
        return None
    body = core.rstrip("fFdD") if not core.lstrip("+-").startswith(("N", "I")) else core
    if "x" in body.lower():
        sign = -1.0 if body.startswith("-") else 1.0
        return sign * float.fromhex(body.lstrip("+-"))
    return float(body.replace("Infinity", "inf"))


def parse_reading(line: str):
    """(id, epoch_s, temperature) or None."""
    parts = java_split(line, ",")
    if len(parts) < 3:
        return None
    if not LONG_RE.match(parts[1]):
        return None
    epoch = int(parts[1])
    if not -(2**63) <= epoch < 2**63:
        return None
    t = parse_double(parts[2])
    if t is None:
        return None
    return parts[0], epoch, t


def double_text(x):
    """Shortest round-trip digits laid out as Double.toString lays them out."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    mant, _, exp = f"{abs(x):.17e}".partition("e")
    r = repr(abs(x))
    # digits and exponent of the shortest form
    m, _, e = r.partition("e")
    ip, _, fp = m.partition(".")
    digits = (ip + fp).lstrip("0")
    lead = len(ip) - 1 if ip.strip("0") else -(len(fp) - len(fp.lstrip("0")) + 1)
    E = (int(e) if e else 0) + lead
    D = digits.rstrip("0") or "0"
    if abs(x) >= 1e7 or abs(x) < 1e-3:
        return f"{sign}{D[0]}.{D[1:] or '0'}E{E}"
    if E >= 0:
        return f"{sign}{D[:E + 1].ljust(E + 1, '0')}.{D[E + 1:] or '0'}"
    return f"{sign}0.{'0' * (-E - 1)}{D}"


def utf16_len(s: str) -> int:
    return len(s.encode("utf-16-le")) // 2


def reading_text(id_, epoch, t) -> str:
    return (
        f"SensorReading{{id='{'null' if id_ is None else id_}', "
        f"timeStamp={'null' if epoch is None else epoch}, temperature={'null' if t is None else double_text(t)}}}"
    )
