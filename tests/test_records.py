"""Tests for request message encoding, decoding and validation against Python's json module."""

from __future__ import annotations

import json
import random

import pytest

from hitmill.model import LENGTH_FIELD, REQUEST_COLUMNS, TEXT_FIELDS
from hitmill.operators import records
from hitmill.operators.changelog import decode_metrics
from tests.support import assert_rows, at, messages, payload, request_log, rows

# All malformed payloads below are synthetic test data.
EDGE_CASE_PAYLOADS = [
    *(
        None,
        b"",
        b" \t\r\n",
        b"\x0c",
        b"nope",
        b"null",
        b"7",
        b'""',
        b"{}",
        b" {\n} ",
        b"[]",
        b'[{"sourceIp":"a"}]',
    ),
    *(
        b'{"sourceIp":"a"} junk',
        b'{"sourceIp":"a"}{}',
        b'{"sourceIp":"a"},{}',
        b'{"sourceIp":"a"}],"seal":1}',
    ),
    *(
        b'{"sourceIp":"a",}',
        b"{'sourceIp':'a'}",
        b'{sourceIp:"a"}',
        b'\xef\xbb\xbf{"sourceIp":"a"}',
        b"{,}",
    ),
    *(
        b'{"sourceIp":"a\\q,"contentLength":3}',
        b'{"sourceIp":"a\tb"}',
        b'{"sourceIp":"a","contentLength":NaN}',
    ),
    *(
        b'{"sourceIp":"a","sourceIp":null}',
        b'{"contentLength":5,"contentLength":"x"}',
        b'{"SOURCEIP":"a"}',
    ),
    *(
        b'{"\\u0073ourceIp":"\\ud83d\\ude00\\/"}',
        b'{"sourceIp":"\xff\xc3x\xed\xa0\x80"}',
        b'{"sourceIp":"$1"}\n',
    ),
    b'{"httpVersion":1.1,"userAgent":true,"sourceIp":{"a": [1, null]},"contentType":""}',
    *(
        b"{1:2}",
        b'{"sourceIp":1.}',
        b'{"sourceIp":-}',
        b'{"sourceIp":+1}',
        b'{"sourceIp":1e}',
        b'{"sourceIp":"a":1}',
    ),
    *(
        b'{"sourceIp":["",{"":"1","-":-2},"\\"3"]}',
        b'{"sourceIp":"true","userAgent":"7","contentType":"{}"}',
    ),
    b'{"via":{"sourceIp":"a","contentLength":9},"httpVersion":"2.0"}',
    *(
        b'{"httpVersion":"1.1","sourceIp":"a","contentLength":%s}' % length
        for length in (
            *b'0 -0 -5 01 1.0 1e2 "12" null true [1]'.split(),
            b"9" * 19,
            b"9" * 50,
        )
    ),
    *(
        payload(httpVersion="", sourceIp="", contentLength=n)
        for n in (2**31 - 1, 2**31, -(2**31), -(2**31) - 1)
    ),
]


@pytest.fixture(scope="module")
def payloads() -> list[bytes | None]:
    """Return the edge cases plus copies of a valid payload truncated or with one byte replaced, inserted or deleted."""
    valid = payload(
        httpVersion="1.1",
        userAgent="curl/8",
        sourceIp="10.0.0.8",
        contentType="a/b",
        contentLength=105,
    )
    mutated = []
    for i in range(len(valid) + 1):
        mutated += [valid[:i], valid[:i] + valid[i + 1 :]]
        for byte in (bytes([code]) for code in b'"\\,:{}[] \n0-\x00\x7f\xff'):
            mutated += [valid[:i] + byte + valid[i:], valid[:i] + byte + valid[i + 1 :]]
    return EDGE_CASE_PAYLOADS + mutated


def parse(message: bytes | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            (message or b"").decode(errors="replace"), parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_decoding_matches_python_reference(spark, payloads):
    def decode(message: bytes | None) -> tuple:
        record = parse(message) or {}
        texts = map(record.get, TEXT_FIELDS)
        length = record.get(LENGTH_FIELD)
        return (
            *(
                (
                    text
                    if isinstance(text, str | None)
                    else json.dumps(text, separators=(",", ":"))
                )
                for text in texts
            ),
            length if type(length) is int and -(2**31) <= length < 2**31 else None,
        )

    decoded = records.decode_requests(
        messages(spark, [(at(), message) for message in payloads])
    )
    actual = [
        (payloads[offset], *values)
        for offset, *values in rows(decoded, "msg_offset", *REQUEST_COLUMNS)
    ]
    assert_rows(actual, [(message, *decode(message)) for message in payloads])


def test_numeric_literal_in_text_field_is_preserved_verbatim(spark):
    numbers = [
        "12345678.5",
        "1e2",
        "1.10",
        "1e400",
        "-0",
        '[1.50,{"a":2E+1}]',
        "9" * 1100,
    ]
    messages_df = messages(
        spark, [(at(), b'{"httpVersion": %s}' % number.encode()) for number in numbers]
    )
    assert rows(
        records.decode_requests(messages_df), "msg_offset", "http_version"
    ) == list(enumerate(numbers))


@pytest.mark.parametrize(
    "length", [b'{"x":1,"x":2}', b"9" * 1100], ids=["repeated name", "long number"]
)
def test_unparseable_content_length_does_not_affect_other_fields(spark, length):
    messages_df = messages(
        spark,
        [(at(), b'{"httpVersion":"1.1","sourceIp":"a","contentLength":%s}' % length)],
    )
    assert rows(records.decode_requests(messages_df), *REQUEST_COLUMNS) == [
        ("1.1", None, "a", None, None)
    ]
    assert rows(records.with_validation_verdict(messages_df), "verdict") == [
        ("bad_length",)
    ]


def test_fields_outside_metric_schema_are_ignored_regardless_of_value(spark):
    window = b'{"x":1,"x":2,"start":"2024-01-01T00:00:00.000Z","end":"2024-01-01T08:00:00.000Z"}'
    metric_payloads = [
        b'{"average":1.5,"count":{"a":1,"a":2},"data_type":"contentLength-average-window-running"}',
        b'{"window":%s,"average":2e1,"data_type":"contentLength-average-window-8h"}'
        % window,
    ]
    decoded = decode_metrics(
        messages(spark, [(at(), message) for message in metric_payloads])
    )
    assert_rows(
        rows(decoded, "window_end", "average"), [(None, 1.5), (at(hours=8), 20.0)]
    )


def test_validation_verdicts_match_python_reference(spark, payloads):
    def validate(message: bytes | None) -> str:
        if not (message or b"").strip(b" \t\n\r"):
            return "empty"
        if (record := parse(message)) is None:
            return "malformed"
        length = record.get(LENGTH_FIELD)
        if length is not None and not (type(length) is int and 0 <= length < 2**31):
            return "bad_length"
        return (
            "missing_field"
            if None in (record.get("httpVersion"), record.get("sourceIp"))
            else "ok"
        )

    validated = records.with_validation_verdict(
        messages(spark, [(at(), message) for message in payloads])
    )
    assert_rows(
        rows(validated, "payload", "verdict"),
        [(message, validate(message)) for message in payloads],
    )


def test_encoding_matches_python_reference_and_round_trips(spark):
    rng = random.Random(1)
    tokens = [
        *map(chr, range(0x21)),
        '"',
        "\\",
        "\\u001F",
        "u000B",
        "/",
        "\x7f",
        "é",
        " ",
        "📎",
    ]
    requests = [
        {
            **{
                column: "".join(rng.choices(tokens, k=rng.randrange(6)))
                for column in TEXT_FIELDS.values()
            },
            rng.choice(list(TEXT_FIELDS.values())): None,
            "content_length": rng.choice([None, 0, -7, 2**31 - 1]),
        }
        for _ in range(1000)
    ] + [{}]

    def encode(request: dict) -> str:
        texts = {
            field: request[column]
            for field, column in TEXT_FIELDS.items()
            if request.get(column) is not None
        }
        return payload(**texts, contentLength=request.get("content_length")).decode()

    log = request_log(spark, requests)
    encoded = records.encode_requests(log)
    assert_rows(rows(encoded, "log_seq", "payload"), enumerate(map(encode, requests)))
    assert_rows(rows(records.decode_requests(encoded), *log.columns), rows(log))


def test_cleaning_fills_nulls_and_preserves_empty_strings(spark, rules):
    log = request_log(
        spark, [{}, {**dict.fromkeys(TEXT_FIELDS.values(), ""), "content_length": -1}]
    )
    assert_rows(
        rows(records.clean_requests(log, rules), *REQUEST_COLUMNS, "browser_family"),
        [(*["Not Defined"] * 4, 0, "Not Defined"), ("", "", "", "", -1, "Other")],
    )
