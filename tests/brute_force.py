"""Row-by-row Python reference implementations of document and scrape parsing, used to verify the Spark jobs."""

import json
import math
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.support import read_feed_rows

MALFORMED = object()
MISSING = object()
EPOCH = datetime(1970, 1, 1)

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
}
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?|\d{8}T\d{6}"
)


def parse_json(text):
    """Parse JSON with numbers as exact decimals, returning MALFORMED for invalid input."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=reject_constant,
            parse_int=Decimal,
            parse_float=Decimal,
        )
    except (TypeError, ValueError):
        return MALFORMED


def documents(data_dir):
    """Return the ``position_docs`` rows that hold JSON objects, with the parsed object under ``json``."""
    rows = (
        row | {"json": parse_json(row["doc"])}
        for row in read_feed_rows(data_dir, "position_docs")
    )
    return [row for row in rows if isinstance(row["json"], dict)]


def lookup(value, path):
    for key in path.split("."):
        value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def get_numeric_latitude(document):
    value = lookup(document, "iss_position.latitude")
    return float(value) if isinstance(value, Decimal) else None


def canonical(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{canonical(key)}:{canonical(value[key])}" for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return (
        f"{(value + 0).normalize():f}"
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False)
    )


def collect_typed_paths(value, path="$"):
    path_counts = Counter()
    children = (
        [(f"{path}[]", item) for item in value] if isinstance(value, list) else []
    )
    if isinstance(value, dict):
        children = [(f"{path}.{key}", item) for key, item in value.items()]
    for child_path, child in children:
        path_counts[child_path, JSON_TYPES[type(child)]] += 1
        path_counts += collect_typed_paths(child, child_path)
    return path_counts


def extract_timestamp(document):
    value = lookup(document, "timestamp")
    if isinstance(value, str) and re.fullmatch(r" *[+-]?\d+ *", value, re.ASCII):
        value = Decimal(value)
    try:
        if isinstance(value, Decimal):
            return EPOCH + timedelta(
                microseconds=round(value * (1000 if value > 10**12 else 10**6))
            )
        if (
            isinstance(value, str)
            and re.fullmatch(ISO_TIMESTAMP_PATTERN, value, re.ASCII)
            and "T24" not in value
        ):
            ts = datetime.fromisoformat(value)
            return ts.replace(tzinfo=None) - (ts.utcoffset() or timedelta())
    except (OverflowError, ValueError):
        pass
    return None


def flatten(document):
    """Validate a document and flatten it to ``(message, ts, latitude, longitude, reject_reason)``."""

    def parse_coordinate(value):
        is_numeric_string = isinstance(value, str) and re.fullmatch(
            f" *{DECIMAL_PATTERN} *", value, re.ASCII
        )
        return (
            float(value)
            if is_numeric_string or isinstance(value, Decimal)
            else math.nan
        )

    null_fields = (None,) * 4
    if not isinstance(document, dict):
        return *null_fields, "not_object"
    position = document.get("iss_position", {})
    message = document.get("message")
    if not isinstance(position, dict):
        return *null_fields, "bad_position"
    coordinates = [
        parse_coordinate(position.get(name, Decimal(0)))
        for name in ("latitude", "longitude")
    ]
    if not all(map(math.isfinite, coordinates)):
        return *null_fields, "bad_coordinate"
    if not isinstance(message, str):
        return *null_fields, "bad_message"
    return (
        (*null_fields, "long_message")
        if len(message) > 255
        else (message, extract_timestamp(document), *coordinates, None)
    )


def get_first_valid_positions(rows):
    """Map each document id to the position row of its first valid document."""
    positions_by_id = {}
    for row in sorted(rows, key=lambda row: row["ingest_seq"]):
        *values, reason = flatten(parse_json(row["doc"]))
        if reason is None:
            positions_by_id.setdefault(row["doc_id"], (row["doc_id"], *values))
    return positions_by_id


def read_existing_positions(data_dir):
    return {
        row["id"]: tuple(row.values())
        for row in read_feed_rows(data_dir, "position_rows")
    }


def expected_imported_positions(data_dir):
    return list(
        (
            get_first_valid_positions(read_feed_rows(data_dir, "position_docs"))
            | read_existing_positions(data_dir)
        ).values()
    )


def outcome(response):
    """Classify an API response and return ``(outcome, documents)``."""
    if response["failure"] is not None or response["http_status"] is None:
        return "no_answer", []
    if response["http_status"] >= 400:
        return "http_error", []
    body = parse_json(response["body"])
    if body is MALFORMED:
        return "malformed", []
    items = body if isinstance(body, list) else [body]
    if not all(isinstance(item, dict) for item in items):
        return "not_documents", []
    return "stored" if items else "empty", items


def polled(data_dir):
    """Return ``(request_id, item_no, document)`` for each polled document, ordered by request and item."""
    responses = sorted(
        read_feed_rows(data_dir, "api_responses"), key=lambda row: row["request_id"]
    )
    return [
        (row["request_id"], *item)
        for row in responses
        for item in enumerate(outcome(row)[1], start=1)
    ]


def extract_message(document):
    return document["message"] if isinstance(document.get("message"), str) else None


def parse_scraped_samples(data_dir):
    """Return deduplicated ``(metric, label entries, ts, value)`` samples and the number of distinct rejected lines."""
    samples, rejected = {}, set()
    for scrape in sorted(
        read_feed_rows(data_dir, "scrapes"), key=lambda row: row["ts"]
    ):
        for line_no, line in enumerate((scrape["body"] or "").split("\n")):
            line = line.strip(" \t")
            if not line or line.startswith("#"):
                continue
            try:
                metric, labels, ts, value = _parse_sample(line)
            except (ValueError, LookupError, TypeError, OverflowError):
                rejected.add((scrape["job"], scrape["instance"], scrape["ts"], line_no))
                continue
            for name in ("job", "instance"):
                unused_name = name
                while unused_name in labels:
                    unused_name = f"exported_{unused_name}"
                labels[unused_name] = labels.get(name)
                labels[name] = scrape[name]
            samples.setdefault(
                (metric, tuple(sorted(labels.items())), ts or scrape["ts"]), value
            )
    return [(*key, value) for key, value in samples.items()], len(rejected)


def _parse_sample(line):
    metric = re.match(r"[a-zA-Z_:][\w:]*", line, re.ASCII)[0]
    pos, labels = len(metric), {}
    if line[pos] == "{":
        pos += 1
        while line[pos] != "}":
            name = re.match(r'([a-zA-Z_]\w*)="', line[pos:], re.ASCII)[1]
            pos, value = pos + len(name) + 2, ""
            while line[pos] != '"':
                escaped = line[pos] == "\\"
                value += (
                    {"\\": "\\", '"': '"', "n": "\n"}[line[pos + 1]]
                    if escaped
                    else line[pos]
                )
                pos += 1 + escaped
            if name in labels or line[pos + 1] not in ",}":
                raise ValueError(line)
            labels[name] = value
            pos += 1 + (line[pos + 1] == ",")
        pos += 1
    value_match = re.fullmatch(
        rf"[ \t]+(?P<value>{DECIMAL_PATTERN}|NaN|[+-]Inf)([ \t]+(?P<ms>[+-]?\d+))?",
        line[pos:],
        re.ASCII,
    )
    ts = value_match["ms"] and EPOCH.replace(tzinfo=UTC) + timedelta(
        milliseconds=int(value_match["ms"])
    )
    return metric, labels, ts, float(value_match["value"])
