"""A character-by-character reader of the staging CSV dialect, used to check the Spark parse."""

from __future__ import annotations

FIELDS = 5


def read_records(text: str) -> list[tuple[list[str | None] | None, str | None]]:
    """All records of one file after its header: (values or None, reject reason or None)."""
    records = []
    i, n = 0, len(text)
    if n == 0:
        return []
    while i < n or (records == [] and i == 0):
        fields, reason, i = _record(text, i)
        records.append((fields, reason))
        if i >= n:
            break
    out = []
    for values, reason in records[1:]:
        if reason is None and len(values) != FIELDS:
            reason = "field_count"
        out.append((None if reason else values, reason))
    return out


def _record(text: str, i: int):
    n = len(text)
    values: list[str | None] = []
    open_quote = after_quote = False
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            closed = False
            while i < n:
                c = text[i]
                if c == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    closed = True
                    break
                buf.append(c)
                i += 1
            if not closed:
                open_quote = True
            junk_start = i
            while i < n and text[i] != "," and not _at_break(text, i):
                i += 1
            if i > junk_start:
                after_quote = True
            values.append("".join(buf))
        else:
            start = i
            while i < n and text[i] != "," and not _at_break(text, i):
                i += 1
            raw = text[start:i]
            values.append(None if raw in ("", "\\N") else raw)
        if i < n and text[i] == ",":
            i += 1
            continue
        i += _break_len(text, i)
        reason = "open_quote" if open_quote else "after_quote" if after_quote else None
        return values, reason, i


def _at_break(text: str, i: int) -> bool:
    return text[i] == "\n" or (text[i] == "\r" and i + 1 < len(text) and text[i + 1] == "\n")


def _break_len(text: str, i: int) -> int:
    if i >= len(text):
        return 0
    return 2 if text[i] == "\r" else 1
