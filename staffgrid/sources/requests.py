"""Turn raw change requests into one field map per request.

A request row carries the payload as sent: a JSON object or a URL-encoded
form, chosen by ``content_type``. Parsing runs in built-in expressions
(``from_json`` into a string map, ``split`` and ``try_url_decode`` for forms),
so it is vectorised, needs no Python worker, and scales with the number of
partitions.

Redeliveries (rows repeating a ``request_seq``) are dropped; bodies that do not
parse are kept with a ``quarantine_reason`` so nothing is lost silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON = "application/json"
FORM = "application/x-www-form-urlencoded"
EMPTY_BODY = "empty body"
MALFORMED_BODY = "malformed body"

# JSON text up to a number outside quotes, and that number; a number that Spark may write in another way.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
NUMBER_AFTER_TEXT = rf'\G([^"0-9-]*+(?:{JSON_STRING}[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
REWRITTEN_NUMBER = r"[0-9][.eE]|-0"

ENDPOINTS = ("add", "update_personal_details", "update_work_details", "update_salary_details", "update_status",
             "assign_team_member", "remove_team_member", "delete")


def _last_key_wins(entries: Column) -> Column:
    """Map from an array of (key, value) structs where a repeated key keeps its last value.

    Duplicates are removed explicitly, so the result does not depend on the
    session's map-key de-duplication policy.
    """
    kept = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)),
                                                    lambda later: later["key"] == e["key"]))
    unique = F.size(F.array_distinct(entries.getField("key"))) == F.size(entries)
    return F.when(unique, F.map_from_entries(entries)).otherwise(F.map_from_entries(kept))


def _form_pairs(body: Column) -> Column:
    """(key, value) structs of a URL-encoded form: split at '&', then at the first '='
    ('' when there is none), '+' as space and percent-decoding; a bad escape gives a NULL.
    A piece with an empty key, as after a trailing '&', is left out."""
    pairs = F.transform(F.split(body, "&", -1), lambda p: F.struct(
        F.try_url_decode(F.substring_index(p, "=", 1)).alias("key"),
        F.try_url_decode(F.when(F.instr(p, "=") > 0, F.substr(p, F.instr(p, "=") + 1)).otherwise(F.lit("")))
        .alias("value")))
    return F.filter(pairs, lambda kv: kv["key"].isNull() | kv["value"].isNull() | (kv["key"] != ""))


def _one_json_object(body: Column) -> Column:
    """The (key, value) members of a body that is exactly one valid JSON object, else NULL.

    Spark's parser ignores what follows the first whole value. So the body is read as an item of a list and as a member
    of an object, each with something behind it. Text that closes one of the two early is not valid in the other.

    Spark also rewrites some numbers (1.50 as 1.5). With all numbers in quotes they keep their text, and nested values
    are taken from the body as it is.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), "array<map<string,string>>", strict)
    held = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')), "body map<string,string>, end string", strict)
    quoted = F.from_json(F.regexp_replace(body, NUMBER_AFTER_TEXT, '$1"$2"'), "map<string,string>", strict)
    members = F.map_entries(listed[0])
    as_written = F.zip_with(members, F.map_entries(quoted), lambda plain, text: F.struct(
        plain["key"].alias("key"), F.when(text["value"].rlike("^-?[0-9]"), text["value"]).otherwise(plain["value"]).alias("value")))
    return F.when((F.size(listed) == 2) & held["body"].isNotNull() & (held["end"] == "1"),
                  F.when(body.rlike(REWRITTEN_NUMBER), as_written).otherwise(members))


def parse_requests(raw: DataFrame) -> DataFrame:
    """Parse raw request rows (no de-duplication) into
    ``request_seq, endpoint, received_at, fields, quarantine_reason``.

    JSON bodies must be one object; its members become text (numbers and
    booleans as JSON text, nested values as compact JSON, null as NULL).
    Form bodies fail on any bad percent escape. A repeated key keeps its last
    value. Each body is parsed once; the checks reuse the parsed columns.
    """
    body = F.col("body")
    ctype = F.col("content_type")
    staged = raw.select(
        "request_seq", "endpoint", "received_at",
        F.coalesce(body.rlike(r"(?U)^\s*\z"), F.lit(True)).alias("_blank"),
        F.when(ctype == JSON, _one_json_object(body)).alias("_json"),
        F.when(ctype == JSON, body.rlike(r"(?s)^\s*\{.*\}\s*\z")).alias("_one_object"),
        F.when(ctype == FORM, _form_pairs(body)).alias("_pairs"),
    )
    json_ok = F.col("_json").isNotNull() & F.col("_one_object")
    form_ok = F.col("_pairs").isNotNull() & ~F.exists("_pairs", lambda kv: kv["key"].isNull() | kv["value"].isNull())
    reason = (F.when(F.col("_blank"), F.lit(EMPTY_BODY))
              .when(~F.coalesce(json_ok | form_ok, F.lit(False)), F.lit(MALFORMED_BODY)))
    entries = F.when(json_ok, F.col("_json")).when(form_ok, F.col("_pairs"))
    return staged.select(
        "request_seq", "endpoint", "received_at",
        F.when(reason.isNull(), _last_key_wins(entries)).cast("map<string,string>").alias("fields"),
        reason.alias("quarantine_reason"))


def load_change_requests(raw: DataFrame, endpoints: Sequence[str] | None = None) -> DataFrame:
    """Drop redelivered rows (one per ``request_seq``) and parse every body.

    Rows that share a ``request_seq`` are copies of one request, so any one of
    them may be kept; de-duplication is a keyed aggregate that shuffles on the
    sequence number only. With ``endpoints``, other requests are filtered out
    first (copies share their endpoint), so the filter reaches the Parquet scan
    and only those requests are de-duplicated and parsed.
    """
    if endpoints is not None:
        raw = raw.filter(F.col("endpoint").isin(*endpoints))
    return parse_requests(raw.dropDuplicates(["request_seq"]))


def request_fields(requests: DataFrame, endpoint: str | Sequence[str], names: Sequence[str],
                   keep: Sequence[str] = ("request_seq",)) -> DataFrame:
    """Accepted requests of one or more endpoints as an all-string table, one column per field.

    A missing field or JSON null gives NULL.
    """
    endpoints = [endpoint] if isinstance(endpoint, str) else list(endpoint)
    accepted = requests.filter(F.col("endpoint").isin(*endpoints) & F.col("quarantine_reason").isNull())
    return accepted.select(*keep, *[F.col("fields").getItem(n).alias(n) for n in names])


def write_request_tables(requests: DataFrame, out_dir: str, fields_by_endpoint: dict[str, Sequence[str]]) -> None:
    """Write accepted requests per endpoint as all-string Parquet tables, and the quarantine.

    ``out_dir`` must be a fresh folder; each endpoint gets ``<out_dir>/<endpoint>``
    and quarantined rows ``<out_dir>/quarantine``.
    """
    for endpoint, names in fields_by_endpoint.items():
        request_fields(requests, endpoint, names).write.mode("errorifexists").parquet(f"{out_dir}/{endpoint}")
    (requests.filter(F.col("quarantine_reason").isNotNull())
     .select("request_seq", "endpoint", "received_at", "quarantine_reason")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
