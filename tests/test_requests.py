"""Parsing raw request payloads into field maps."""

from __future__ import annotations

from staffgrid.sources.requests import load_change_requests, request_fields
from tests.tiny import frame, request

FORM = "application/x-www-form-urlencoded"

# Every payload below is made up for the tests; several are deliberately corrupted.


def parsed(spark, rows):
    out = load_change_requests(frame(spark, "change_requests", rows)).collect()
    return {r.request_seq: (r.fields, r.quarantine_reason) for r in out}


def test_json_bodies(spark):
    rows = [
        request(1, "delete", '{"emp_no": "00012", "n": 3, "flag": true, "z": null, "o": {"k": [1, 2]}}'),
        request(2, "delete", '{"a": "x", "a": "y"}'),
        request(3, "delete", '{"caf\\u00e9": "\\u00e9t\\u00e9"}'),
        request(4, "delete", '{"name": "Zoë"}'),
        request(5, "delete", '{"a": 1'),
        request(6, "delete", "[1, 2]"),
        request(7, "delete", '{"a": 1} trailing'),
        request(8, "delete", "   "),
        request(9, "delete", ""),
        request(10, "delete", "a=1", content_type="text/plain"),
    ]
    got = parsed(spark, rows)
    assert got[1] == ({"emp_no": "00012", "n": "3", "flag": "true", "z": None, "o": '{"k":[1,2]}'}, None)
    assert got[2] == ({"a": "y"}, None)
    assert got[3] == ({"café": "été"}, None)
    assert got[4] == ({"name": "Zoë"}, None)
    for seq in (5, 6, 7, 10):
        assert got[seq] == (None, "malformed body"), seq
    assert got[8] == (None, "empty body")
    assert got[9] == (None, "empty body")


def test_form_bodies(spark):
    rows = [
        request(1, "add", "fname=Mary+Ann&email=a%40b.example&note=x%3Dy&empty=&bare&fname=Zoe", FORM),
        request(2, "add", "address=12%2C+O%27Neil+Road&city=K%C3%B6ln", FORM),
        request(3, "add", "a=%zz", FORM),
        request(4, "add", "a=100%", FORM),
        request(5, "add", "k=a=b", FORM),
    ]
    got = parsed(spark, rows)
    assert got[1] == ({"fname": "Zoe", "email": "a@b.example", "note": "x=y", "empty": "", "bare": ""}, None)
    assert got[2] == ({"address": "12, O'Neil Road", "city": "Köln"}, None)
    assert got[3] == (None, "malformed body")
    assert got[4] == (None, "malformed body")
    assert got[5] == ({"k": "a=b"}, None)


def test_redeliveries_and_endpoint_tables(spark):
    body = '{"organization_id": "7", "emp_no": "00042"}'
    rows = [request(1, "remove_team_member", body), request(1, "remove_team_member", body),
            request(2, "delete", '{"employee_id": 5}')]
    reqs = load_change_requests(frame(spark, "change_requests", rows))
    assert reqs.count() == 2
    table = request_fields(reqs, "remove_team_member", ["organization_id", "emp_no", "missing"]).collect()
    assert [tuple(r) for r in table] == [(1, "7", "00042", None)]
    only = load_change_requests(frame(spark, "change_requests", rows), ["delete"]).collect()
    assert [r.request_seq for r in only] == [2]


def test_request_tables_are_written_per_endpoint_with_the_quarantine(spark):
    import tempfile

    from staffgrid.plans.validation import FIELDS_BY_ENDPOINT
    from staffgrid.sources.requests import write_request_tables

    rows = [request(1, "remove_team_member", '{"organization_id": "7", "emp_no": "00042"}'),
            request(2, "delete", '{"employee_id": 5'), request(3, "delete", "")]
    out = f"{tempfile.mkdtemp(prefix='requests-')}/tables"
    write_request_tables(load_change_requests(frame(spark, "change_requests", rows)), out, FIELDS_BY_ENDPOINT)
    removed = spark.read.parquet(f"{out}/remove_team_member").collect()
    assert [(r.request_seq, r.organization_id, r.emp_no) for r in removed] == [(1, "7", "00042")]
    assert spark.read.parquet(f"{out}/delete").count() == 0
    quarantine = {r.request_seq: r.quarantine_reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantine == {2: "malformed body", 3: "empty body"}


def test_bodies_that_are_not_one_valid_object_are_quarantined(spark):
    bodies = ['{"a":1} {"b":2}', '{"a":1}}', "{'a':'x'}", '{"a":NaN}', '{"a":1},{"b":2}']
    got = parsed(spark, [request(i, "delete", body) for i, body in enumerate(bodies)])
    assert all(found == (None, "malformed body") for found in got.values())


def test_numbers_keep_their_text(spark):
    bodies = ['{"a": 1.50, "b": "x 2.0, \\" 3.10"}', '{"a":1e5,"b":-0.10}', '{"a":12345678901234567890.5}',
              '{"a": 2.50, "b": {"c": [1, 2]}}']
    rows = frame(spark, "change_requests", [request(i, "delete", b) for i, b in enumerate(bodies)])
    got = {r.request_seq: r.fields for r in load_change_requests(rows).collect()}
    assert got == {0: {"a": "1.50", "b": 'x 2.0, " 3.10'}, 1: {"a": "1e5", "b": "-0.10"},
                   2: {"a": "12345678901234567890.5"}, 3: {"a": "2.50", "b": '{"c":[1,2]}'}}


def test_form_pieces_without_a_key_are_left_out(spark):
    rows = frame(spark, "change_requests", [request(1, "delete", "a=1&=2&b&", FORM), request(2, "delete", "=%zz", FORM)])
    got = {r.request_seq: r.fields for r in load_change_requests(rows).collect()}
    assert got == {1: {"a": "1", "b": ""}, 2: None}


def test_text_after_the_object_never_closes_the_wrapper(spark):
    bodies = ['{"a":1},{}]}', '{"a":1},{}]', '{"a":1},"end":1}', '{"a":1}}', '{"a":1}]', '{"a":1},"end":1},{}]', '{"a":1} {"b":2}']
    got = parsed(spark, [request(i, "delete", body) for i, body in enumerate(bodies)])
    assert all(v == (None, "malformed body") for v in got.values())


def test_numbers_beside_nested_values_keep_their_text(spark):
    bodies = {1: '{"a":1.50,"b":[1]}', 2: '{"a":1e5,"o":{"k":"1.0"},"s":"2.0"}', 3: '{"a":-0,"t":"[1.5]","a2":-0.0}'}
    got = parsed(spark, [request(i, "delete", body) for i, body in bodies.items()])
    assert got[1][0] == {"a": "1.50", "b": "[1]"}
    assert got[2][0] == {"a": "1e5", "o": '{"k":"1.0"}', "s": "2.0"}
    assert got[3][0] == {"a": "-0", "t": "[1.5]", "a2": "-0.0"}
