"""Slow, character-by-character reference parsers for staged files, used to verify the loads."""

import csv
import io
import json
import math
import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, datetime
from typing import NamedTuple

from spokework.schemas import TRIPS_SCHEMA
from spokework.weather.observations import COLUMNS

_TIME_FORMATS = [
    *(
        f"%Y-%m-%d{separator}%H:%M:%S{fraction}"
        for separator in " T"
        for fraction in ("", ".%f")
    ),
    *(f"%m/%d/%Y %H:%M{seconds}" for seconds in ("", ":%S")),
]


class TripRecord(NamedTuple):
    file_path: str
    line_no: int
    line: str
    fields: int | None
    values: tuple | None


def get_staged_files(tables: dict, stage: str) -> list[tuple[str, str]]:
    rows = tables["stage_files"]
    return [
        (row["file_path"], row["content"]) for row in rows if row["stage_name"] == stage
    ]


def read_trip_records(tables: dict) -> Iterator[TripRecord]:
    """Yield every record in the staged trip files. Rejected records have `values` set to None."""
    for path, content in get_staged_files(tables, "trips"):
        for line_no, line in enumerate(content.removeprefix("\ufeff").split("\n"), 1):
            if not line:
                continue
            try:
                fields = _split_csv_line(line)
                raw_values = (fields + [""] * len(TRIPS_SCHEMA))[: len(TRIPS_SCHEMA)]
                values = tuple(
                    _parse_field(raw, dtype) if raw else None
                    for raw, dtype in zip(raw_values, TRIPS_SCHEMA.values())
                )
                yield TripRecord(path, line_no, line, len(fields), values)
            except (ValueError, IndexError):
                yield TripRecord(path, line_no, line, None, None)


def read_valid_trips(tables: dict) -> list[tuple]:
    return [
        (r.file_path, r.line_no, *r.values)
        for r in read_trip_records(tables)
        if r.values
    ]


def read_weather_elements(tables: dict) -> Iterator[tuple[str, object]]:
    for path, content in get_staged_files(tables, "weather"):
        for value in parse_json_values(content) or []:
            for element in value if isinstance(value, list) else [value]:
                yield path, element


def parse_json_values(content: str) -> list | None:
    """Return the top-level values of a JSON or JSON Lines file, or None if it is malformed."""
    with suppress(ValueError):
        return [json.loads(content)]
    with suppress(ValueError):
        return [json.loads(line) for line in content.split("\n") if line.strip()]
    return None


def get_json_field(element: object, key: str, dtype: str = "string") -> object:
    value = element.get(key) if isinstance(element, dict) else None
    if isinstance(value, float) and value.is_integer():
        value = int(value)
    with suppress(ValueError):
        return None if value is None else _parse_field(str(value), dtype)
    return None


def parse_observation(element: dict) -> tuple:
    return tuple(get_json_field(element, key, dtype) for key, dtype in COLUMNS.values())


def parse_upload_records(content: str) -> list[list[str]]:
    return [
        record for record in csv.reader(io.StringIO(content, newline="\n")) if record
    ]


def cast_lossless(text: str | None, dtype: str) -> object:
    with suppress(ValueError):
        if text and (dtype == "string" or text == text.strip()):
            return _parse_field(text, dtype)
    return None


def _split_csv_line(line: str) -> list[str]:
    remaining, fields = list(reversed(line + ",")), []
    while remaining:
        characters = []
        if remaining[-1] == '"':
            remaining.pop()
            while (character := remaining.pop()) != '"' or remaining[-1] == '"':
                characters.append(remaining.pop() if character == '"' else character)
            if remaining.pop() != ",":
                raise ValueError("text after the closing quote")
        else:
            while (character := remaining.pop()) != ",":
                characters.append(remaining.pop() if character == "\\" else character)
        fields.append("".join(characters))
    return fields


def _parse_field(text: str, dtype: str) -> object:
    if dtype == "string":
        return text
    text = text.strip()
    if dtype in ("int", "bigint"):
        limit = 2 ** (31 if dtype == "int" else 63)
        if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit:
            return int(text)
    if dtype == "double" and math.isfinite(float(text)):
        return float(text)
    if dtype == "date" and text.count("-") == 2:
        return date(*map(int, text.split("-")))
    if dtype == "timestamp_ntz":
        for time_format in _TIME_FORMATS:
            with suppress(ValueError):
                return datetime.strptime(text, time_format)
    raise ValueError(f"{text!r} is no {dtype}")
