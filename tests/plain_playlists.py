"""Playlists read from landed documents row by row, to compare the jobs with."""

from __future__ import annotations

import json
import re
from urllib.parse import urlsplit


def _page(link):
    if not isinstance(link, str) or "/playlists/" not in link:
        return None
    playlist = re.match(r"[^/?]*", link.split("/playlists/", 1)[1])[0]
    values = [p.partition("=")[2] for p in urlsplit(link).query.split("&") if p.partition("=")[0] == "offset"]
    offset = int(values[0]) if values and re.fullmatch("[0-9]+", values[0]) and int(values[0]) < 2**63 else 0
    return playlist, offset


def _is_int(value):
    return isinstance(value, int) and not isinstance(value, bool)


def documents(rows):
    """Documents with an items array: dicts of id, landing time, page, total, next page and items."""
    for r in rows:
        if not r.file_path.rsplit("/", 1)[-1].endswith(".json"):
            continue
        try:
            value = json.loads(r.payload)
        except ValueError:
            continue
        if isinstance(value, dict) and isinstance(value.get("items"), list):
            total = value.get("total")
            yield {
                "doc_id": r.doc_id,
                "at": (r.landed_at, r.doc_id),
                "page": _page(value.get("href")),
                "next": _page(value.get("next")),
                "total": total if _is_int(total) else None,
                "items": [(i, x) for i, x in enumerate(value["items"]) if isinstance(x, dict) and isinstance(x.get("track"), dict)],
            }


def artist_ids(track):
    artists = track.get("artists")
    found = [a for a in artists if a is not None] if isinstance(artists, list) else []
    return [a["id"] if isinstance(a, dict) and isinstance(a.get("id"), str) else None for a in found]


def current(docs):
    """Documents of the present pages, by playlist and offset."""
    newest, latest = {}, {}
    for d in sorted((d for d in docs if d["page"]), key=lambda d: d["at"]):
        newest[d["page"]] = latest[d["page"][0]] = d
    return [d for (p, o), d in sorted(newest.items()) if latest[p]["total"] is None or o < latest[p]["total"]]


def assembled(docs):
    """(playlist, position, document, track id, artist ids) of every present track."""
    count = {}
    for d in current(docs):
        playlist = d["page"][0]
        for _, item in d["items"]:
            count[playlist] = count.get(playlist, 0) + 1
            track = item["track"]
            name = track.get("id") if isinstance(track.get("id"), str) else None
            yield playlist, count[playlist], d["doc_id"], name, artist_ids(track)
