"""Small synthetic input tables that cover many edge cases at once.

Timestamps come from a coarse grid, so they tie, fall on window boundaries and differ by exact thresholds.
One hot IP sends a third of the requests, days are missing, offsets have gaps, and any optional value may be
null, empty or malformed.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from hitmill.model import STANDARD_METRICS, horizon_width
from hitmill.sources.dataset import TABLE_SCHEMAS
from tests.support import make_arrow_table, payload

HOT_ADDRESS = "203.0.113.10"

# Daylight saving time starts on 10 March in the test session's time zone.
_FIRST_DAY = datetime(2024, 3, 8, tzinfo=timezone.utc)
_DAY_OFFSETS = (0, 1, 2, 3, 6, 9, 10, 17)

_ADDRESSES = [
    *(
        None,
        "",
        "unix:",
        "Not Defined",
        " 10.0.0.1",
        "10.0.0.1\n",
        "10.0.0.01",
        "256.1.1.1",
        "１.2.3.4",
    ),
    *(
        "0.0.0.0",
        "255.255.255.255",
        "::ffff:10.7.3.1",
        "::FFFF:10.7.3.1",
        "::",
        "::1",
        "1::",
        "\U0001f600",
        "￮",
    ),
    *(
        "2001:DB8:00a::1",
        "2001:db8::7:8",
        "1:2:3:4:5:6:7:8",
        "1::3:4:5:6:7:8",
        "1:2:3:4::5:6:7:8",
        "1::2::3",
        ":1::2",
    ),
    *(f"10.{7 + n % 2}.{n % 5}.{n}" for n in range(60)),
]
_USER_AGENTS = [
    *(
        None,
        "",
        "Not Defined",
        " ",
        "curl/8.1",
        " curl/8.1",
        "Chrome/",
        "Chrome/x Chrome/7",
        "Chrome/120.0 Mobile",
    ),
    *(
        "Chrome/119 Edg/1",
        "Firefox/007",
        "Version/17 Safari/6",
        'a"b\\c\td',
        "星舟/1.0",
        "x" * 5000 + "Firefox/9",
    ),
]
_CONTENT_TYPES = [
    *(
        None,
        None,
        "",
        "Not Defined",
        "not defined",
        " Not Defined",
        ";q=1",
        "\tText/HTML ; a=b",
        "text/html",
    ),
    *(
        "İMAGE/PNG",
        "application/json",
        "application/json; charset=utf-8",
        "\U0001f4ce" * 14,
    ),
]
_HTTP_VERSIONS = ["1.1", "1.1", "1.1", "2.0", "1.0", "", None]
_CONTENT_LENGTHS = [
    None,
    None,
    0,
    -5,
    1,
    2,
    7,
    1023,
    1024,
    65535,
    65536,
    2**29,
    2**31 - 1,
    -(2**31),
]
_CONTENT_LENGTH_HEADERS = [
    "12",
    " +7x",
    "-1.9",
    "0x1A",
    "0x",
    "abc",
    "",
    None,
    "4294967296",
    "9" * 25,
]
_METRIC_VALUES = {
    "count": [0, 1, 2, 2, 9, 1.5, "3"],
    "average": [0.0, -1.5, 3, 2.5, 1.9e27, None],
}
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"nope",
    b"[]",
    b"7",
    b"null",
    b"{}",
    b'{"sourceIp":"10.0',
    b'{"contentLength":"5"}',
]

_RULES = [
    (30, "Chrome/.* Mobile", "Chrome Mobile"),
    (5, "^curl/", "curl"),
    (40, "Chrome/", "Chrome"),
]
_RULES += [
    (20, "Edge?/", "Edge"),
    (50, "Firefox/", "Firefox"),
    (60, "Version/.*Safari/", "Safari"),
]
_TRIAL_RULES = [*_RULES, (1, "Defined", "Never"), (2, "^$", "Blank")]
_TRIAL_RULES += [(70, "Chrome/1", "Shadowed"), (80, "tool", "curl")]
_CIDR_BLOCKS = [
    "10.0.0.0/8",
    "10.7.9.9/16",
    "10.7.0.0/16",
    "10.7.3.0/24",
    "10.8.1.1/32",
    "128.0.0.0/1",
    None,
    "",
]
_CIDR_BLOCKS += [
    "10.8.0.0/33",
    "10.8.0.0/016",
    "010.8.0.0/16",
    "10.8.0.0/16\n",
    "2001:db8::/32",
]


def _generate_timestamps(rng: random.Random, count: int) -> list[datetime]:
    """Generate timestamps in arrival order: ascending, except for about 10% that arrive late."""
    times = sorted(
        _FIRST_DAY
        + timedelta(
            days=rng.choice(_DAY_OFFSETS),
            hours=rng.choice([0, 0, 5, 7, 8, 23]),
            minutes=rng.choice([0, 0, 0, 1, 5, 10, 25, 30, 55, 60]),
            seconds=rng.choice([0, 0, 0, 2, 3, 5, -0.001, 0.001]),
        )
        for _ in range(count)
    )
    return [
        rng.choice(times[: i + 1]) if rng.random() < 0.1 else time
        for i, time in enumerate(times)
    ]


def _generate_offsets(rng: random.Random, count: int) -> list[int]:
    """Generate increasing offsets with a gap that leaves at least a quarter of their range empty."""
    return [
        7 * i + rng.randrange(7) + (5 * count if i > count * 0.4 else 0)
        for i in range(count)
    ]


def _generate_request(rng: random.Random) -> tuple:
    source_ip = HOT_ADDRESS if rng.random() < 1 / 3 else rng.choice(_ADDRESSES)
    user_agent = (
        f"tool-{rng.randrange(90)}/1"
        if rng.random() < 0.1
        else rng.choice(_USER_AGENTS)
    )
    return (
        rng.choice(_HTTP_VERSIONS),
        user_agent,
        source_ip,
        rng.choice(_CONTENT_TYPES),
        rng.choice(_CONTENT_LENGTHS),
    )


def _generate_request_payload(rng: random.Random) -> bytes | None:
    if rng.random() < 0.15:
        return rng.choice(_MALFORMED_PAYLOADS)
    field_names = (
        "httpVersion",
        "userAgent",
        "sourceIp",
        "contentType",
        "contentLength",
    )
    return payload(
        **{
            name: value
            for name, value in zip(field_names, _generate_request(rng))
            if value is not None
        }
    )


def _generate_headers(rng: random.Random) -> list | None:
    headers = [
        *(
            (name, rng.choice(_USER_AGENTS))
            for name in ("User-Agent", "USER-agent", "User-Agent ", None, "Ünï")
        ),
        *(
            (name, rng.choice(_CONTENT_TYPES))
            for name in ("Content-Type", "content-type", "content-type")
        ),
        *(
            (name, rng.choice(_CONTENT_LENGTH_HEADERS))
            for name in ("Content-Length", "CONTENT-LENGTH")
        ),
        *(
            ("X-Forwarded-For", value)
            for value in (" 10.1.1.1\t, 10.2.2.2", ", x", None, "unknown")
        ),
        None,
    ]
    return (
        rng.sample(headers, rng.randrange(len(headers)))
        if rng.random() < 0.95
        else None
    )


def _generate_metric_payload(rng: random.Random, time: datetime) -> bytes | None:
    if rng.random() < 0.05:
        return rng.choice(_MALFORMED_PAYLOADS)
    data_type = rng.choice(STANDARD_METRICS.data_types)
    field, measure, _, horizon = data_type.split("-")
    record: dict[str, object] = (
        {field: rng.choice(_CONTENT_TYPES + _ADDRESSES[:8])}
        if measure == "count"
        else {}
    )
    if width := horizon_width(horizon):
        duration = timedelta(microseconds=width)
        start = (
            _FIRST_DAY
            + (min(time, _FIRST_DAY + timedelta(days=6)) - _FIRST_DAY)
            // duration
            * duration
        )
        record["window"] = {
            "start": f"{start:%FT%T}.000Z",
            "end": f"{start + duration:%FT%T}.000Z",
        }
    record[measure] = rng.choice(_METRIC_VALUES[measure])
    return payload(**record, data_type=data_type)


def _assign_partitions(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    """Assign messages to skewed partitions with overlapping offsets, and add some duplicates."""
    offsets = {0: 0, 3: 0, 4: 2**40, -1: -50}
    partitioned = [(900, 7, *messages[0][1:])]
    for _, time, content in messages:
        partition = rng.choice([0, 0, 0, 3, 3, 4, -1])
        offsets[partition] += rng.choice([1, 1, 1, 2, 9])
        partitioned.append((partition, offsets[partition], time, content))
    return rng.sample(partitioned, len(partitioned)) + rng.sample(partitioned, 60)


def make(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table."""
    rng = random.Random(seed)
    log = [
        (seq, time, *_generate_request(rng))
        for seq, time in zip(
            _generate_offsets(rng, 1500), _generate_timestamps(rng, 1500)
        )
    ]
    for i in range(40):
        time = _FIRST_DAY + timedelta(
            seconds=100 * i + rng.choice([0, 0, 0, 0, 10, 11]), microseconds=i % 2
        )
        log.append((-1 - i, time, "1.1", "curl/8.1", "192.0.2.1", None, None))
    raw_requests = [
        (
            f"{rng.getrandbits(128):032x}",
            time,
            rng.choice(_HTTP_VERSIONS),
            _generate_request(rng)[2],
            _generate_headers(rng),
        )
        for time in _generate_timestamps(rng, 300)
    ]
    requests = [
        (offset, time, _generate_request_payload(rng))
        for offset, time in zip(
            _generate_offsets(rng, 3000), _generate_timestamps(rng, 3000)
        )
    ]
    # Two IPs missing from the request log: one sends 30 requests in just under five minutes, one in exactly five.
    intervals = {"new-1": 10.3, "new-2": 300 / 29}
    bursts = [
        (source_ip, interval * step)
        for source_ip, interval in intervals.items()
        for step in range(30)
    ]
    for i, (source_ip, seconds) in zip(
        rng.sample(range(len(requests)), len(bursts)), bursts
    ):
        time = _FIRST_DAY + timedelta(days=1, seconds=seconds)
        requests[i] = (
            requests[i][0],
            time,
            payload(userAgent=rng.choice(_USER_AGENTS), sourceIp=source_ip),
        )
    metrics = [
        (offset, time, _generate_metric_payload(rng, time))
        for offset, time, _ in requests
    ]
    spool_files = [
        (f"{rng.getrandbits(128):032x}", time, _generate_request_payload(rng) or b"")
        for time in _generate_timestamps(rng, 80)
    ]
    return {
        "request_log": rng.sample(log, len(log)) + rng.sample(log, 50) + log[:1] * 30,
        "raw_requests": raw_requests + rng.sample(raw_requests, 30),
        "ingress_messages": rng.sample(requests, len(requests)),
        "metric_messages": rng.sample(metrics, len(metrics)),
        "spool_files": [*spool_files, ("0" * 32, _FIRST_DAY, b"")],
        "source_labels": [
            (ip, rng.random() < 0.4, rng.random() < 0.3)
            for ip in [*_ADDRESSES[1::2], "192.0.2.99"]
        ],
        "agent_rules": _RULES,
        "trial_agent_rules": _TRIAL_RULES,
        "network_blocks": [
            (100 - i, cidr, None if i == 3 else f"net {i}")
            for i, cidr in enumerate(_CIDR_BLOCKS)
        ],
        "ingress_partitions": _assign_partitions(rng, requests),
        "metric_partitions": _assign_partitions(rng, metrics),
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
