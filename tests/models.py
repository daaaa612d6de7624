"""Row-by-row Python models of the ordered rules, for property tests."""

from __future__ import annotations

import math

MIN_POSITIVE = 5e-324


def _gt(a, b):
    return not (math.isnan(a) or math.isnan(b)) and a > b


def _lt(a, b):
    return not (math.isnan(a) or math.isnan(b)) and a < b


def rising(rows, interval=10, strict=False):
    """rows: (seq, id, epoch_s, temperature, arrival_s) in seq order."""
    end = max((r[4] for r in rows), default=None)
    state, out = {}, []
    for _, key, _, t, at in rows:
        if t is None:
            continue
        st = state.setdefault(key, {"prev": None, "due": None, "fired": False})
        if st["due"] is not None and not st["fired"] and st["due"] <= at:
            out.append((key, st["due"]))
            st["fired"] = True
        p = st["prev"] if st["prev"] is not None else (None if strict else MIN_POSITIVE)
        if p is not None:
            if _gt(t, p) and st["due"] is None:
                st["due"], st["fired"] = at + interval, False
            elif _lt(t, p):
                st["due"], st["fired"] = None, False
        st["prev"] = t
    for key, st in state.items():
        if st["due"] is not None and not st["fired"] and st["due"] <= end:
            out.append((key, st["due"]))
    return sorted(out)


def jumps(rows, threshold=10.0):
    prev, out = {}, []
    for seq, key, _, t, _ in rows:
        if t is None:
            continue
        if key in prev:
            d = abs(t - prev[key])
            if not math.isnan(d) and d >= threshold:
                out.append(seq)
        prev[key] = t
    return sorted(out)


def count_windows(rows, size=10, slide=2):
    seen, out = {}, {}
    for seq, key, _, t, _ in rows:
        if t is None:
            continue
        vals = seen.setdefault(key, [])
        vals.append(t)
        if len(vals) % slide == 0:
            w = vals[-size:]
            total = 0.0
            for v in w:
                total += v
            out[seq] = total / len(w)
    return out


def running_max_by(rows):
    held, out = {}, {}
    for seq, key, epoch, t, _ in rows:
        if t is None:
            continue
        h = held.get(key)
        higher = h is None or (math.isnan(t) and not math.isnan(h[0])) or (
            not math.isnan(t) and not math.isnan(h[0]) and t > h[0])
        if higher:
            held[key] = (t, seq, epoch)
        out[seq] = held[key]
    return out


def lateness(rows, window=5, disorder=2, lateness_s=60):
    """{seq: (window_end, wm, kind)} over rows with a temperature."""
    top, out = None, {}
    for seq, _, epoch, t, _ in rows:
        if t is None:
            continue
        end = epoch - epoch % window + window
        wm = None if top is None else top - disorder
        if wm is None or wm < end:
            kind = "on_time"
        elif wm < end + lateness_s:
            kind = "late"
        else:
            kind = "too_late"
        out[seq] = (end, wm, kind)
        top = epoch if top is None else max(top, epoch)
    return out


def firings(rows):
    """Set of (id, window_end, kind, trigger_seq, chosen seq)."""
    cls = lateness(rows)
    by_window, out = {}, set()
    for seq, key, epoch, t, _ in rows:
        if t is None or cls[seq][2] == "too_late":
            continue
        by_window.setdefault((key, cls[seq][0]), []).append((seq, t, cls[seq][2]))

    def best(items):
        return min(items, key=lambda x: (math.isnan(x[1]), x[1] if not math.isnan(x[1]) else 0.0, x[0]))[0]

    for (key, end), items in by_window.items():
        on = [x for x in items if x[2] == "on_time"]
        if on:
            out.add((key, end, "on_time", max(x[0] for x in on), best(on)))
        for x in items:
            if x[2] == "late":
                upto = [y for y in items if y[0] <= x[0]]
                out.add((key, end, "late", x[0], best(upto)))
    return out
