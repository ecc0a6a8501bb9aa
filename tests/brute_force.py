"""Direct Python statements of the event rules, used to check the Spark jobs
row by row on small tables. Written independently of the library."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

JSON_SPACE = " \t\n\r"


class Fraction(decimal.Decimal):
    """A number with a fraction or exponent, and how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


class Whole(int):
    """A whole number, and how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


_DECODER = json.JSONDecoder(
    parse_float=Fraction, parse_int=Whole, parse_constant=lambda name: (_ for _ in ()).throw(ValueError(name))
)
INVALID = object()


def _decode_prefix(text: str):
    stripped = text.lstrip(JSON_SPACE)
    return _DECODER.raw_decode(stripped), stripped


def lenient(text):
    """First JSON value of the text, trailing text ignored; INVALID when unparsable."""
    if text is None:
        return INVALID
    try:
        (value, _), _ = _decode_prefix(text)
    except ValueError:
        return INVALID
    return value


def strict_object(text):
    """The object when the text is exactly one JSON object, white space aside; else INVALID."""
    if text is None:
        return INVALID
    try:
        (value, end), stripped = _decode_prefix(text)
    except ValueError:
        return INVALID
    if stripped[end:].strip(JSON_SPACE) or not isinstance(value, dict):
        return INVALID
    return value


def label(text) -> str:
    value = lenient(text)
    if value is INVALID or not isinstance(value, dict) or "bot" not in value:
        return "parse-error"
    bot = value["bot"]
    if isinstance(bot, bool):
        return "bot" if bot else "non-bot"
    if isinstance(bot, str):
        return "bot" if bot.strip("".join(chr(c) for c in range(33))) == "true" else "non-bot"
    if isinstance(bot, int):
        return "bot" if bot != 0 else "non-bot"
    return "non-bot"


def _json_text(value) -> str:
    return json.dumps(value) if isinstance(value, bool) else value.text


def website(text) -> str:
    value = lenient(text)
    if value is INVALID or not isinstance(value, dict) or "server_name" not in value:
        return "parse-error"
    name = value["server_name"]
    if isinstance(name, str):
        return name
    if name is None:
        return "null"
    if isinstance(name, (dict, list)):
        return ""
    return _json_text(name)


def document_id(text):
    doc = strict_object(text)
    if doc is INVALID:
        return INVALID
    meta = doc.get("meta")
    if not isinstance(meta, dict) or "id" not in meta:
        return None
    ident = meta["id"]
    if isinstance(ident, str):
        return ident or None
    if isinstance(ident, (bool, int, float, decimal.Decimal)):
        return _json_text(ident)
    return None


def window_start(ts: dt.datetime, seconds: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1, tzinfo=ts.tzinfo)
    micros = (ts - epoch) // dt.timedelta(microseconds=1)
    size = seconds * 1_000_000
    return epoch + dt.timedelta(microseconds=micros - micros % size)


def distinct_records(rows: list[dict]) -> list[dict]:
    seen = {}
    for row in rows:
        seen.setdefault((row["topic"], row["partition"], row["offset"]), row)
    return list(seen.values())


def late_flags(rows: list[dict], seconds: int) -> dict:
    """(topic, partition, offset) -> (late, stream_time) by the zero-grace rule in offset order."""
    out = {}
    by_part: dict = {}
    for row in distinct_records(rows):
        by_part.setdefault((row["topic"], row["partition"]), []).append(row)
    for part_rows in by_part.values():
        stream_time = None
        for row in sorted(part_rows, key=lambda r: r["offset"]):
            end = window_start(row["timestamp"], seconds) + dt.timedelta(seconds=seconds)
            late = stream_time is not None and end <= stream_time
            out[(row["topic"], row["partition"], row["offset"])] = (late, stream_time)
            stream_time = row["timestamp"] if stream_time is None else max(stream_time, row["timestamp"])
    return out


ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$")


def iso_millis(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        whole = dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    fraction = text[20:-1] if text[19] == "." else ""
    return int(whole.timestamp()) * 1000 + int((fraction + "000")[:3])


def _int32(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31


def valid_issue(e) -> bool:
    if not isinstance(e, dict):
        return False
    if not all(isinstance(e.get(k), str) for k in ("url", "html_url", "title", "state")):
        return False
    if not _int32(e.get("number")):
        return False
    if iso_millis(e.get("created_at")) is None or iso_millis(e.get("updated_at")) is None:
        return False
    user = e.get("user")
    if not isinstance(user, dict) or not all(isinstance(user.get(k), str) for k in ("url", "html_url", "login")):
        return False
    if not _int32(user.get("id")):
        return False
    pr = e.get("pull_request", None)
    if pr is not None and not (isinstance(pr, dict) and isinstance(pr.get("url"), str) and isinstance(pr.get("html_url"), str)):
        return False
    return True


def page_elements(pages: list[dict]):
    """(page row, position, element) for every element of every status-200 array page."""
    for page in pages:
        if page["status"] != 200:
            continue
        try:
            body = json.loads(page["body"])
        except (ValueError, TypeError):
            continue
        if not isinstance(body, list):
            continue
        for pos, element in enumerate(body):
            yield page, pos, element
