"""Small edge-case feeds with nulls, duplicates, ties, boundary values and hot keys.

All data here, including the corrupted JSON and scrape lines, is synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

from tercet.plans.metrics import names

MIDNIGHT = datetime(2025, 12, 1, tzinfo=UTC)

NAMES = [
    None,
    "",
    "Martin",
    "martin",
    "Martin ",
    "Zoé",
    "Zoe\u0301",
    "é" * 25,
    "é" * 26,
    "😀" * 25,
    "\uffee",
    "😀",
]
SUBJECTS = [
    None,
    "",
    "Deep Learning 1",
    "deep learning 1",
    "Deep Learning 1 ",
    "Algèbre 2",
    "x" * 26,
]

# Raw JSON values for each field of a position document.
TIMES = [
    *"1700000000 1700000000.5 1700000000.1234567 1700000000123 1700000000123.4567 1000000000001 1e9 1.7E12".split(),
    *"1000000000000 1000000000000.5 0 -1.25 -62135596800 -62135596801 253402300799 253402300800".split(),
    *"253402300799999 253402300800000 1e300 1e-300 1700000000000000000 true null [] {} [1700000000]".split(),
    *map(
        json.dumps,
        [
            "1700000000",
            " +1700000000 ",
            "-5",
            "1700000000123",
            "20250826",
            "0" * 50 + "7",
            "9" * 50,
        ],
    ),
    *map(
        json.dumps,
        [
            "1700000000.5",
            "1700000000\n",
            "\t17",
            "١٢٣",
            "1e9",
            "",
            " ",
            "soon",
            "2025-08",
            "10:00:00",
        ],
    ),
    *map(
        json.dumps,
        [
            "2025-08-26",
            "2025-02-30",
            "2024-02-29",
            "2025-8-26",
            " 2025-08-26",
            "2025-08-26Z",
        ],
    ),
    *map(
        json.dumps,
        [
            "2025-08-26T10",
            "2025-08-26T10:00",
            "2025-08-26 10:00Z",
            "2025-08-26T10:00:00+02:00",
        ],
    ),
    *map(
        json.dumps,
        [
            "2025-08-26T10:00-00:30",
            "2025-08-26T10:00:00+23:59",
            "2025-08-26T10:00:00+24:00",
        ],
    ),
    *map(
        json.dumps,
        [
            "2025-08-26T10:00:00.1234567891234Z",
            "2025-08-26T10:00:00.",
            "2025-08-26T24:00:00",
        ],
    ),
    *map(
        json.dumps,
        [
            "2025-08-26T23:59:60",
            "2025-08-26t10:00",
            "2025-03-09T02:30:00",
            "2025-11-02 01:30:00",
        ],
    ),
    *map(
        json.dumps,
        [
            "20250826T100000",
            "20250826T100000Z",
            "20251326T100000",
            "0000-12-31T23:30-01:00",
        ],
    ),
    *map(
        json.dumps,
        [
            "0001-01-01",
            "0001-01-01T00:00+00:01",
            "9999-12-31T23:59-00:01",
            "1582-10-10",
            "2025-08-26\n",
        ],
    ),
]
COORDINATES = [
    *"12.5 0 -0.0 -7 1.5e-7 2E2 999 123456789012345678901234567890 null true [1] {}".split(),
    *map(
        json.dumps,
        [
            "12.5",
            " +1.5e1 ",
            ".5",
            "5.",
            "-3",
            "1,5",
            "north",
            "",
            "NaN",
            "inf",
            "1d",
            "0x10",
            "1e999",
        ],
    ),
    json.dumps("1\n"),
]
MESSAGES = [
    *map(json.dumps, ["ok", "", " ok ", 'a "b"\n\\', "😀" * 255, "x" * 256]),
    "null",
    "7",
    '{"a":1}',
]
TYPES = [
    *'"fix" "f\\u0069x" "Fix" "é" "null" "2" "2.0E1" 2 2.0 2e0 20e-1 2.50 1e21 1.5e-7 -0e0 0 true null'.split(),
    *['["fix"]', '{"b": 1e1, "a": [2.0, "x"]}', '{"a":[2,"x"],"b":10}'],
]
OTHER_DOCUMENTS = [
    "{}",
    ' {\r\n"message": "spaced"\n}\t',
    '{"message":"ok","iss_position":null}',
    '{"message":"ok","iss_position":[{"latitude":1}]}',
    '{"message":"ok","iss_position":"{\\"latitude\\":1}"}',
    '{"Message":"ok","ISS_position":{"Latitude":1},"Source":1}',
    '{"message":"ok","iss_position":{"lattitude":5},"source":null}',
    '{"source":{"station":"gs\\u002d01","source":1},"n":null,"\\uffee":1,"😀":[null,{"a":null}],"":0}',
    '{"source":[{"station":"gs-01"}]}',
    '{"a.b":1,"a":{"b":2,"c d":[[],[[1,"x"]],{}]},"iss_position.latitude":3}',
    '{"deep":' + '{"k":[' * 60 + "1" + "]}" * 60 + "}",
    json.dumps(
        {f"key{number}": number for number in range(50)}
        | {"message": "wide", "source": "s"}
    ),
]
INVALID_DOCUMENTS = [
    *[
        "",
        " ",
        "null",
        "42",
        '"busy"',
        "[]",
        "<html></html>",
        '{"message":"o',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
    ],
    *[
        '{"message":"a","message":"b"}',
        '{"message":"a","x":[{"k":1,"\\u006b":2}]}',
        '{"a":01}',
        '{"a":"\t"}',
    ],
    *[
        '{"message":"ok"} x',
        '{"message":"ok"}{}',
        '{"message":"ok"},{}',
        '{"message":"ok"}]',
        '{"message":"ok"},0]',
    ],
]

SCRAPE_LINES = [
    *[
        "# comment",
        "",
        " \t",
        "up 1",
        "up 2",
        " up{} 3\t",
        "a:b_1\t-1.5e3",
        "nan NaN",
        "high +Inf",
        "low -Inf",
    ],
    *[
        'm{a="1",b="2"} 1',
        'm{b="2",a="1",} 2',
        'm{a=""} .5',
        'm{a="x y,z}{=#"} 5.',
        r'm{a="q\"\\n\n\\\\"} 1',
    ],
    *[
        'm{job="j",instance="i"} 1',
        'm{exported_job="e"} 1',
        'm{job="j",exported_job="e"} 1',
    ],
    *[
        "stamped 1 1764547200000",
        "stamped 2 -1000",
        'm{a="' + r"ab\"" * 5000 + '"} 1',
        'm{a="\r\u2028é"} 1',
    ],
    *[
        "up",
        "1up 1",
        "up 1 2 3",
        "up 1 1.5",
        "up inf",
        "up Inf",
        "up 0x1",
        "up 1d",
        "up 1\r",
        "up 1 " + "9" * 30,
    ],
    *[
        'm {a="1"} 1',
        'm{a="1"}1',
        'm{a="1", b="2"} 1',
        'm{a="1",a="2"} 1',
        "m{a=1} 1",
        "m{,} 1",
        'm{a="1"b="2"} 1',
    ],
    *[r'm{a="\t"} 1', 'm{a:b="1"} 1', 'm{a="1",,} 1', 'm{a="cut'],
]


def generate_edge_case_feeds():
    """Generate deterministic edge-case rows for every feed."""
    rng = random.Random(7)
    feeds = {
        **_generate_school_feeds(rng),
        **_generate_document_feeds(rng),
        "bench_runs": _generate_bench_runs(rng),
        "metric_samples": _samples(rng),
        "scrapes": _generate_scrapes(rng),
        "statement_stats": _generate_statement_stats(rng),
    }
    for rows in feeds.values():
        rng.shuffle(rows)
    return feeds


def _generate_school_feeds(rng):
    base_times = [
        "2025-01-31 23:00",
        "2025-03-09 01:30",
        "2025-08-26",
        "2025-09-30 23:00",
        "2025-11-02",
        "2025-12-02",
    ]
    base_times += ["2025-12-31 23:30", "1969-12-31 23:00"]

    def random_timestamp():
        offset = timedelta(
            minutes=30 * rng.randrange(-1, 5), microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        return rng.choice(
            [None, *[datetime.fromisoformat(rng.choice(base_times)) + offset] * 20]
        )

    def random_student_id():
        return rng.choice([None, *[1] * 25, *range(-1, 45)])

    def random_course_id():
        return rng.choice([None, *[43] * 15, *range(30, 58)])

    enrolments = [
        (
            random_timestamp(),
            random_student_id(),
            rng.choice([True, True, False, False, None]),
        )
        for _ in range(400)
    ]
    logs = [
        (random_student_id(), random_course_id(), random_timestamp())
        for _ in range(900)
    ]
    return {
        "students": [
            (student_id, rng.choice(NAMES), rng.choice(NAMES))
            for student_id in (-1, *range(2, 40), 99)
        ]
        + [(1, None, "Martin")],
        "courses": [
            (course_id, rng.choice(SUBJECTS))
            for course_id in range(25, 55)
            if course_id != 43
        ]
        + [(43, SUBJECTS[2])],
        "new_students": [
            (random_timestamp(), rng.choice(NAMES), rng.choice(NAMES))
            for _ in range(150)
        ]
        + [(None,) * 3] * 70,
        "enrolments": enrolments + enrolments[:20],
        "connection_logs": logs + logs[:50] + [(1, 43, datetime(2025, 8, 26))] * 400,
    }


def _generate_document_feeds(rng):
    def build_document(
        message='"ok"',
        time="1700000000",
        latitude="1",
        longitude='"2"',
        doc_type='"fix"',
    ):
        position = f'{{"latitude":{latitude},"longitude":{longitude}}}'
        return f'{{"message":{message},"timestamp":{time},"iss_position":{position},"type":{doc_type}}}'

    objects = [build_document(time=time) for time in TIMES] + [
        build_document(message=message) for message in MESSAGES
    ]
    objects += [
        build_document(**{name: value})
        for value in COORDINATES
        for name in ("latitude", "longitude")
    ]
    objects += [
        build_document(doc_type=doc_type) for doc_type in TYPES
    ] + OTHER_DOCUMENTS
    texts = objects + INVALID_DOCUMENTS
    docs = [(f"id{index}", text) for index, text in enumerate(texts)]
    docs += [
        (
            rng.choice(["hot", "hot", 'quo"te\n', f"id{rng.randrange(200)}"]),
            rng.choice(texts),
        )
        for _ in range(200)
    ]

    bodies = [
        None,
        " [ ]\n",
        "[{}, 1]",
        "[{}, null]",
        "[[{}]]",
        "[{}]]",
        f"[{','.join(objects)}]",
        *texts,
    ]
    bodies += [
        f"[{','.join(rng.choices(objects, k=rng.choice([1, 2, 3, 24, 25])))}]"
        for _ in range(60)
    ]
    response_cases = [(200, None, body) for body in bodies]
    response_cases += [
        (status, failure, "{}")
        for status in (None, 200, 399, 400)
        for failure in (None, "timeout")
    ]
    responses = [
        (
            index * 3,
            rng.choice([1, 1, 2, 3]),
            MIDNIGHT + timedelta(hours=rng.randrange(-9, 9)),
        )
        + (
            rng.choice(["https://a.example", "https://A.example"]),
            status,
            rng.randrange(500),
            failure,
            body,
        )
        for index, (status, failure, body) in enumerate(response_cases)
    ]

    times = [
        None,
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime.max,
    ]
    times += [
        datetime(2025, 11, 1, 20) + timedelta(minutes=5 * rng.randrange(99))
        for _ in range(40)
    ]
    latitudes = [0.0, -0.0, 5e-324, -12.5, 999.0, 0.1 + 0.2]
    rows = [
        (f"old{index}", "m", time, rng.choice(latitudes), 1.0)
        for index, time in enumerate(times)
    ]
    rows += [
        ("id0", "ok", datetime(2023, 11, 14, 22, 13, 20), 1.0, 2.0),
        ("id1", "ok", None, 1.0, 2.0),
    ]
    rows += [
        ("a", "", None, nan, inf),
        ("a ", " ", None, -1.0, -inf),
        ("A", "😀" * 255, None, -1.0, nan),
    ]
    return {
        "position_docs": [
            (seq, *doc)
            for seq, doc in zip(
                rng.sample(range(-50, 9999), len(docs)), docs, strict=True
            )
        ],
        "api_responses": responses,
        "position_rows": rows,
    }


def _generate_bench_runs(rng):
    durations = [
        None,
        nan,
        inf,
        0.0,
        -1.0,
        1.0,
        8.0,
        8.0,
        3.0,
        2.675,
        0.005,
        1234567.0,
        40.0,
        17.5,
        21.25,
    ]
    runs = [
        (session, test_name, store, run_no, rng.choice(durations), 1, None)
        for session in range(30)
        for test_name, count in (
            ("full_scan", 1),
            ("Full_scan", 1),
            ("filter_no_index", 2),
            ("filter_with_index", 2),
        )
        for store in ("document", "relational", "other")
        for run_no in range(1, count + 1)
        if rng.random() < 0.9
    ]
    return runs + runs[:1] * 200 + runs[::7]


def _generate_readings(rng, rate=None):
    """Yield samples with jitter, gaps and boundary times: a counter with resets given a per-second rate, else a gauge."""
    ts = MIDNIGHT - timedelta(minutes=rng.randrange(2, 12))
    total = rng.choice([0.0, 5.0, -50.0, 1e9])
    for _ in range(70):
        seconds = rng.choice(
            [15] * 30 + [16.5, 13.5, 0.000001, 14.999999, 0.25, 45, 300, 2400]
        )
        ts += timedelta(seconds=seconds)
        if rate is None:
            yield ts, float(rng.choice([0, 0, 3, 50, 100]))
        else:
            total = (
                rng.random() * rate if rng.random() < 0.04 else total + seconds * rate
            )
            yield ts, total


def _samples(rng):
    hosts = [{"instance": "a"}, {"instance": "b", "job": "node"}, {}]
    databases = [
        host | {"datname": name} for host in hosts[:2] for name in ("x", "X")
    ] + [{}]
    cores = [
        host | {"mode": mode, "cpu": cpu}
        for host in hosts
        for mode in ("idle", "Idle")
        for cpu in "01"
    ]
    texts = [None, 'say "a",\nb=c', "é", *(f"select {number}" for number in range(10))]
    statements = [{"instance": "a", "query_text": text} for text in texts]
    series = [(names.CPU_SECONDS, labels, rng.uniform(0, 0.3)) for labels in cores]
    series += [
        (metric, labels, None)
        for metric in (names.MEMORY_TOTAL, names.MEMORY_AVAILABLE)
        for labels in hosts
    ]
    series += [(names.CONNECTIONS, labels, None) for labels in databases] + [
        ("other", {}, None),
        ("", {}, None),
    ]
    for metric in (names.DISK_READ, names.DISK_WRITTEN, names.COMMITS, names.ROLLBACKS):
        series += [
            (metric, labels, rng.uniform(0, 9)) for labels in rng.sample(databases, 4)
        ]
    for metric in (names.BLOCKS_HIT, names.BLOCKS_READ):
        series += [
            (metric, labels, rng.uniform(0, 9) if labels else 0.0)
            for labels in databases
        ]
    for metric in (names.STATEMENT_TIME, names.STATEMENT_CALLS):
        series += [(metric, labels, rng.uniform(0, 9)) for labels in statements]

    rows = []
    for metric, labels, rate in series:
        for ts, value in _generate_readings(rng, rate):
            faults = [[value, value], [value, value - 1], [None], [nan], [inf, value]]
            for sample_value in rng.choice([[value]] * 12 + faults):
                entries = [*labels.items(), *rng.choice([[], [], [("zone", None)]])]
                rows.append(
                    (metric, rng.sample(entries, len(entries)), ts, sample_value)
                )
    return rows + rows[:1] * 3000


def _generate_scrapes(rng):
    rows = []
    for job, instance, failure_rate in (
        ("node", "a", 0.3),
        ("node", "A", 0.0),
        ("postgres", "a", 0.7),
        ("x", "", 1),
    ):
        for ts, value in _generate_readings(rng, 0.5):
            body = f'{names.CPU_SECONDS}{{mode="idle"}} {value}\n{names.CONNECTIONS} 4\nstamped {value} 1764547200000\n'
            rows.append(
                (job, instance, ts, None if rng.random() < failure_rate else body)
            )
    rows += [
        ("odd", "lines", MIDNIGHT, "\n".join(SCRAPE_LINES)),
        ("odd", "empty", MIDNIGHT, ""),
    ]
    return rows + rows[::5] + rows[-2:]


def _generate_statement_stats(rng):
    rows = []
    for instance in ("full rank", "dependent", "brief"):
        for queryid, text in (
            (None, None),
            (-(2**63), "select 1"),
            (7, "SELECT 1"),
            (8, "select 1"),
        ):
            totals = [0, 0.0, 0, 0, 0]
            for ts, _ in list(_generate_readings(rng))[
                : 1 if instance == "brief" else None
            ]:
                calls, hits = rng.randrange(5), rng.randrange(100)
                other_deltas = (
                    (2 * calls, hits, 0)
                    if instance == "dependent"
                    else (rng.randrange(9), hits, rng.randrange(4))
                )
                deltas = (
                    calls,
                    0.5 * calls + 0.01 * hits + rng.random(),
                    *other_deltas,
                )
                base_totals = (0 if rng.random() < 0.02 else total for total in totals)
                totals = [
                    total + delta
                    for total, delta in zip(base_totals, deltas, strict=True)
                ]
                rows.append((ts, instance, queryid, 1, text, *totals))
    invalid_rows = [
        (*row[:5], 10**6, time, 1, 1, 1)
        for row, time in zip(rows, (None, nan, inf), strict=False)
    ]
    conflicting_rows = [(*row[:5], row[5] + 1, 0.0, *row[7:]) for row in rows[:200:20]]
    return (
        rows
        + invalid_rows
        + conflicting_rows
        + rows[:1] * 300
        + [(MIDNIGHT, "brief", 9, 1, "once", 1, 1.0, 1, 1, 1)]
    )
