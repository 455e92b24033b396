"""The request parser equals a plain-Python implementation of the same rules on a whole table."""

from __future__ import annotations

import json
import re
from urllib.parse import unquote

import pytest

from staffgrid.sources.requests import load_change_requests
from staffgrid.sources.tables import Tables
from tests.conftest import data_root


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_python(content_type, body):
    if body is None or body.strip() == "":
        return None, "empty body"
    if content_type == "application/json":
        try:
            pairs = json.loads(body, object_pairs_hook=lambda kv: kv)
        except ValueError:
            return None, "malformed body"
        if not isinstance(pairs, list):
            return None, "malformed body"
        out = {}
        for k, v in pairs:
            out.pop(k, None)
            out[k] = _text(v)
        return out, None
    if content_type == "application/x-www-form-urlencoded":
        out = {}
        for piece in body.split("&"):
            key, eq, value = piece.partition("=")
            parts = []
            for raw in (key, value if eq else ""):
                if re.search(r"%(?![0-9A-Fa-f]{2})", raw):
                    return None, "malformed body"
                parts.append(unquote(raw.replace("+", " "), errors="replace"))
            if parts[0]:
                out[parts[0]] = parts[1]
        return out, None
    return None, "malformed body"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_parser_matches_python_on_whole_table(spark, folder):
    raw = Tables(spark, str(data_root() / folder)).change_requests
    bodies = {r.request_seq: (r.content_type, r.body) for r in raw.collect()}
    got = {r.request_seq: (r.fields, r.quarantine_reason) for r in load_change_requests(raw).collect()}
    assert got.keys() == bodies.keys()
    for seq, (ctype, body) in bodies.items():
        assert got[seq] == parse_python(ctype, body), (seq, body[:120])
