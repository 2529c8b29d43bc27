"""Synthetic edge-case rows for every rule and time window. Many are deliberately malformed."""

import json
from datetime import datetime, timedelta

from tests.builders import Log

# Pairs of (record, expected rule violations).
VALIDATION_CASES = [
    (Log("ok"), []),
    (Log("null_region", region=None), []),
    (Log("null_version", status="failed", version=None), []),
    (
        Log(
            "lenient", user_id="", action="\t", ip_address="not-an-ip", version="v10.25"
        ),
        [],
    ),
    (Log("no_break_space", action=" "), []),
    (Log("line_break", version="v1.0\n"), []),
    (Log("at_run_time", "2024-06-01T00:00:00Z"), []),
    (Log("daylight_gap", "2024-03-10T02:30:00Z"), []),
    (Log("leap_day", "2024-02-29T23:59:59Z", action="crash\n" + "é" * 40_000), []),
    (Log(None, user_id="twice"), []),
    (Log(None, user_id="twice"), []),
    (Log(None, user_id="twice", region=None), []),
    (Log(None, status=" FAILED"), ["invalid_status"]),
    (Log(None, status=" FAILED"), ["invalid_status"]),
    (Log("null_status", status=None), ["null_status"]),
    (
        Log("wrong_case", status="Success", region="in", version="V1.0"),
        ["invalid_status", "invalid_region", "invalid_version"],
    ),
    (Log("dotless_i", region="ın"), ["invalid_region"]),
    (Log("wide_digits", version="v３.１"), ["invalid_version"]),
    (Log("two_breaks", version="v1.0\n\n"), ["invalid_version"]),
    (Log("null_time", None), ["invalid_timestamp"]),
    (Log("fraction", "2024-01-05T10:00:00.123Z"), ["invalid_timestamp"]),
    (Log("three_faults", " 2024-01-05 10:00:00.5 "), ["invalid_timestamp"]),
    (Log("short_month", "2024-1-5T10:00:00Z"), ["invalid_timestamp"]),
    (Log("feb_30", "2024-02-30T10:00:00Z"), ["invalid_timestamp"]),
    (Log("hour_24", "2024-02-03T24:00:00Z"), ["invalid_timestamp"]),
    (Log("second_60", "2024-02-03T10:00:60Z"), ["invalid_timestamp"]),
    (Log("time_break", "2024-02-03T10:00:00Z\n"), ["invalid_timestamp"]),
    (Log("unreal_future", "2099-04-31T10:00:00Z"), ["invalid_timestamp"]),
    (
        Log("spaces", action="  ", ip_address="  ", version="v1.0.0"),
        ["missing_ip", "empty_action", "invalid_version"],
    ),
    (
        Log("just_late", "2024-06-01T00:00:01Z", None),
        ["null_user_id", "future_timestamp"],
    ),
    (
        Log(*[None] * 8),
        [
            "null_user_id",
            "null_status",
            "invalid_timestamp",
            "missing_ip",
            "empty_action",
        ],
    ),
    (Log("twin"), ["duplicate_log_id"]),
    (Log("twin"), ["duplicate_log_id"]),
    (Log("unlike_twin", region=None), ["duplicate_log_id"]),
    (Log("unlike_twin", status="SUCCESS"), ["invalid_status", "duplicate_log_id"]),
]
RAW = [record for record, _ in VALIDATION_CASES]

MODIFIED = [
    Log("ok", region=None),
    Log("null_region", region=None),
    Log("daylight_gap", "2024-03-10T02:45:00Z", action="view"),
    Log("null_version", status="lost"),
    Log("twin"),
    Log("brand_new"),
    Log(None, user_id="twice"),
]


def _make_stored_row_at(
    offset_seconds: float, user_id: str, **fields: str | None
) -> tuple:
    """Build a stored row offset from a midnight that is a boundary for every time window."""
    timestamp = datetime(2024, 3, 10) + timedelta(seconds=offset_seconds)
    return Log(None, timestamp.isoformat(), user_id, **fields).stored()


STORED = [
    Log("ok", action="old").stored(),
    Log("ok", action="older").stored(datetime(2024, 5, 6), "inserted"),
    *[Log("null_region", region=None).stored()] * 2,
    *[Log("revised", action="only here").stored()] * 2,
    Log("at_retention", "2024-03-03T00:00:00Z", status="pending", region="").stored(),
    Log("before_1970", "1969-12-31T23:59:59Z").stored(),
    *[
        _make_stored_row_at(seconds, "gaps")
        for seconds in (-1800, 0, 1800, 3600.000001, 7200, 9000, 10800)
    ],
    *[
        _make_stored_row_at(60, "ties", action=action)
        for action in ("view", "login", "view", "Zoom", "😀", "ｚ")
    ],
    *[
        _make_stored_row_at(seconds, "buyer", action=action)
        for seconds, action in enumerate(
            ["view", "login", "purchase", "view", "add_to_cart"], -1
        )
    ],
    *[
        _make_stored_row_at(
            seconds, f"guess{seconds}", status="failed", ip_address="203.0.113.99"
        )
        for seconds in (-900, -300, -300, 0, 299, 300, 901, 5000)
    ],
    _make_stored_row_at(6000, "guessed", ip_address="203.0.113.99"),
    _make_stored_row_at(6001, "guessed"),
    _make_stored_row_at(0, "retry", status="failed"),
    _make_stored_row_at(0, "retry"),
    _make_stored_row_at(900_000.5, "retry"),
    _make_stored_row_at(0, "nomad", region=None, version=None, ip_address="0.0.0.0"),
    _make_stored_row_at(5, "nomad", region="EU", version="v2.9", ip_address="0.0.0.0"),
    _make_stored_row_at(5, "nomad", region="US", version="v02.9", ip_address="0.0.0.0"),
    _make_stored_row_at(
        5, "nomad", region=None, version="v9.9\n", ip_address="0.0.0.0"
    ),
    *[
        _make_stored_row_at(
            500_000, "nomad", region=None, version=None, ip_address="0.0.0.0"
        )
    ]
    * 2,
    *[
        _make_stored_row_at(
            seconds,
            "cut off",
            status="failed",
            ip_address=f"198.51.100.{host}",
            region="XX",
        )
        for seconds in (-1, 0, 899.5, 1800)
        for host in range(3)
    ],
    _make_stored_row_at(
        0, "crasher", action="crash_report: at a.b:1\n at c.d:2\n at a.b:3"
    ),
    _make_stored_row_at(0, "crasher", action="crash_report: no stack"),
    *[
        _make_stored_row_at(0, "upgrader", version=v)
        for v in ("v2.9", "v2.10", "v1.99999999999999999999999")
    ],
]

_DELIVERIES = [
    *[(record, "2024-05-25T08:00:00") for record in RAW],
    (Log("revised", action="first"), "2024-05-25T09:00:00"),
    (Log("revised", action="first"), "2024-05-26T09:00:00"),
    (Log("revised", action="second", region=None), "2024-05-27T09:00:00"),
    (Log("revised", action="first"), "2024-05-27T09:00:00"),
    (Log("revised", status=None), "2024-05-31T09:00:00"),
    (Log("leap_day", status="spoilt"), "2024-05-31T09:00:00"),
    (Log(None, user_id="twice"), "2024-05-31T09:00:00"),
    (Log("hour_late", "2024-05-26T11:00:00Z"), "2024-05-26T12:00:00"),
    (Log("over_an_hour", "2024-05-26T11:00:00Z"), "2024-05-26T12:00:00.000001"),
    (
        Log("two_hours_early", "2024-05-26T14:00:00Z", region=None),
        "2024-05-26T12:00:00",
    ),
    (Log("left_bank", "2024-05-27T23:00:00Z", "bridged"), "2024-05-27T23:00:00"),
    (Log("right_bank", "2024-05-28T00:00:00Z", "bridged"), "2024-05-27T23:59:00"),
    (Log("bridge", "2024-05-27T23:30:00Z", "bridged"), "2024-05-28T23:30:00"),
    (Log("too_late", "2024-05-27T23:30:00Z", "bridged"), "2024-05-28T23:30:01"),
    (Log("far_ahead", "2024-05-28T01:59:59Z"), "2024-05-27T23:59:59"),
    *[
        (
            Log("outage", "2024-05-27T22:00:00Z", status=status, region="XX"),
            "2024-05-28T00:00:00",
        )
        for status in ["failed"] * 4 + ["success"] * 6
    ],
]
FEED = [
    record.delivered(-index, received_at)
    for index, (record, received_at) in enumerate(_DELIVERIES, 1)
]


def as_json(record: Log, **extra: object) -> str:
    return json.dumps({**record._asdict(), **extra})


PAYLOADS = [
    *map(as_json, RAW),
    as_json(Log("typed"), user_id=7, ip_address=["10.0.0.1"], huge=2**63, Status="x"),
    as_json(Log("extras"), mixed=1, number=1, nothing=None, **{"": 1, "a.b": {}}),
    as_json(Log("more_extras"), mixed=[1], number=1.5),
    " \n" + json.dumps(dict(sorted(Log("reordered")._asdict().items())), indent=2),
    as_json(Log("escaped")).replace("log_id", "log\\u005fid"),
    as_json(Log("trailing")) + " and more",
    as_json(Log("first_of_two")) + "," + as_json(Log("second_of_two")),
    as_json(Log("bracket")) + "]",
    as_json(Log("cut"))[:-1],
    as_json(Log("quotes")).replace('"', "'"),
    f"[{as_json(Log('wrapped'))}]",
    *["{}", "null", "42", '"text"', "", " ", None],
]
LINES = [
    (-index, datetime(2024, 5, 25), payload)
    for index, payload in enumerate(PAYLOADS, 1)
]

_CONTENTS = [
    ("raw", json.dumps([record._asdict() for record in RAW], indent=1)),
    ("modified", json.dumps([record._asdict() for record in MODIFIED])),
    ("raw", as_json(Log("line_1")) + "\r\n \n" + as_json(Log("line_2")) + "\n"),
    ("raw", as_json(Log("then_junk")) + "\nnot JSON"),
    ("raw", f"[{as_json(Log('cut_array'))},"),
    ("raw", f"[{as_json(Log('beside_null'))}, null]"),
    ("raw", f"[{as_json(Log('beside_number'))}, 3]"),
    ("raw", f"[[{as_json(Log('nested'))}]]"),
    *[
        (snapshot, as_json(Log("copied")))
        for snapshot in ("raw", "raw", "raw", "a/b=c %", "")
    ],
    *[("modified", content) for content in ("", " \t\r\n", "[]", "[{}]", "42", "null")],
]
FILES = [(-index, *file) for index, file in enumerate(_CONTENTS, 1)]

REQUESTS = [
    (-day, user, datetime(2024, 5, day))
    for day, user in enumerate(["u1", "u1", "U1", None, "", "nobody"], 1)
]

TABLES = {
    "raw_logs": RAW,
    "modified_logs": MODIFIED,
    "stored_logs": STORED,
    "log_feed": FEED,
    "log_lines": LINES,
    "log_files": FILES,
    "erasure_requests": REQUESTS,
}

ORDERS = [
    {"o_orderkey": -1},
    {"o_orderkey": -2},
    {"o_orderkey": -3, "o_custkey": 1, "o_orderstatus": "f", "o_orderpriority": "  "},
    {"o_orderkey": -4, "o_custkey": 1, "o_orderpriority": "1-URGENT\n"},
    *[
        {"o_orderkey": n, "o_custkey": -1, "o_orderdate": datetime(2001, 1, 1)}
        for n in (-5, -6)
    ],
]
