"""Edge-case rows for every input table. All data, including the malformed files, is synthetic."""

import json
from datetime import date, datetime

from tests.support import docx, make_paragraph_xml

EARLY_TIMESTAMP = datetime(2019, 1, 5, 6, 7, 8, 900_000)
LATE_TIMESTAMP = datetime(2019, 3, 20)
DST_GAP_TIMESTAMP = datetime(2019, 3, 10, 2, 30)

_TRIP_LINES = [
    r"60,2019-03-10 02:30:00,3/10/2019 2:31,1,Hall\, North,1.5,-2e1,2,a\\b,.5,5.,7,,x,1980,1",
    '"61"," 2019-03-10T02:30:00.123456 ","03/10/2019 02:31:09"," 1 ","a ""b"", c \\ d","",""',
    "",
    " 62 ,2019-03-10 02:45:00,,+3,  padded  ",
    "63,2019-03-10 02:59:59.999999,,,,,,,,,,,,,,2,extra,",
    "64,,,,,,,,,,,,,,,1\r",
    '65,,,,in"side,,,,"""",,,,"""""",\\"',
    ",",
    " ",
    '66,,,,"never closed',
    '67,,,,"closed"early,',
    "68,,,,ends in an escape\\",
    '69,,,,,,,,,,,,,,,,"broken beyond the last column',
    "NULL",
    "2147483648",
    "1.0",
    "70,2019-02-29 00:00:00",
    "71,2019-03-01",
    "72,2019-03-01 00:00:00Z",
    "73,13/1/2019 0:00",
    "74,2019-03-01 24:00:00",
    "75,,,9223372036854775808",
    "76,,,,,1f",
    "77,,,,,NaN",
    "78,,,,,1e999",
    '79,,,,"' + 'long ""quoted"", ' * 20_000 + '"',
    "80,,,,line separator\\ ",
]

_OBSERVATION = {
    "station": "72502",
    "obsTime": "2019-03-10T02:51:00",
    "weatherCondition": "Mist",
}
_OBSERVATION_JSON = json.dumps(_OBSERVATION)
_DUPLICATE_KEYS_JSON = (
    '{"x": 1, "x": {"y": 1, "y": 2}, "weatherCondition": "Hail", '
    + _OBSERVATION_JSON[1:]
)
_PAGES = {
    "metadata": {"pageCount": "2"},
    "pages": [{"index": "1", "content": " a "}, 7, None],
}

_EDGE_CASE_FILE_NAMES = [
    "_b.csv",
    ".c.csv",
    "_late/d.csv",
    "2019-03-01T10:00.csv",
    "b.csv.deflate",
    "b.csv.bz2",
    "e.csv._COPYING_",
    "x.unfinished",
    "../../up//and/./about.csv/",
    "~000/%/-%2F{a,b}*?\\\t.csv",
    "長:_" * 70 + ".csv.gz",
]

_FILES = {
    "trips/odd/a b+c%20[1].csv": "\n".join(_TRIP_LINES),
    "trips/odd/再送.csv.gz": "\n".join(_TRIP_LINES) + "\n\n",
    "trips/odd/day=1/upper.CSV": _TRIP_LINES[0],
    "trips/odd/empty.csv": "",
    "trips/odd/empty.csv.gz": "",
    "trips/odd/blank.csv": "\n\n",
    "trips/odd/marked.csv": "\ufeff81\n\ufeff82",
    **{f"trips/{name}": str(n) for n, name in enumerate(_EDGE_CASE_FILE_NAMES)},
    **{f"weather/{name}": _OBSERVATION_JSON for name in _EDGE_CASE_FILE_NAMES},
    **{f"reviews/{name}": "RATING\n5" for name in _EDGE_CASE_FILE_NAMES},
    "weather/odd/repeated_keys.json": f"[{_OBSERVATION_JSON}, {_DUPLICATE_KEYS_JSON}]",
    "weather/odd/repeated_keys_per_line.json": f"{_DUPLICATE_KEYS_JSON}\n{_OBSERVATION_JSON}",
    "parsed/odd/repeated_keys.json": '{"pages": 1, "pages": [{"content": "a", "content": "b"}]}',
    "weather/odd/array.json": json.dumps(
        [_OBSERVATION, None, 1, "x", [_OBSERVATION], {}]
    ),
    "weather/odd/lines.json.gz": f"{_OBSERVATION_JSON}\r\n \n{_OBSERVATION_JSON}\nnull\n",
    "weather/odd/object.json": json.dumps(
        _OBSERVATION | {"station": 72502, "coco": "3"}, indent=1
    ),
    "weather/odd/null.json": "null",
    "weather/odd/nothing.json": "[]",
    "weather/odd/empty.json": "",
    "weather/odd/last_line_cut.json": f"{_OBSERVATION_JSON}\n{_OBSERVATION_JSON[:20]}",
    "weather/odd/two_on_a_line.json": f"{_OBSERVATION_JSON} {_OBSERVATION_JSON}",
    "weather/odd/comma_separated.json": f"{_OBSERVATION_JSON},{_OBSERVATION_JSON}",
    "weather/odd/stray_bracket.json": f"{_OBSERVATION_JSON}]",
    "reviews/odd/reordered.csv": (
        "\nreview_text,Extra,Rating,REVIEW_ID,review_date\n\n"
        '"a, ""b""\n\nc\\",1e3,4.5,1,2019-02-30\n'
        ' spaced ,-2, 5,x,2019-03-10\n"",,,99999999999999999999\n,,,,,,too many\nshort'
    ),
    "reviews/odd/header_only.csv": "REVIEW_ID,,RATING",
    "reviews/odd/empty.csv": "",
    "parsed/odd/plain.json": json.dumps(_PAGES),
    "parsed/odd/wrapped.json": json.dumps(json.dumps(_PAGES)),
    "parsed/odd/wrapped_twice.json": json.dumps(json.dumps(json.dumps(_PAGES))),
    "parsed/odd/wrong_case.json": json.dumps({"Pages": _PAGES["pages"]}),
    "parsed/odd/no_array.json": json.dumps({"pages": {"index": 0}}),
    "parsed/odd/fractions.json": json.dumps(
        {"pages": [{"index": 1.5}, {"index": 2.0}]}
    ),
    "parsed/odd/trailing.json": json.dumps(_PAGES) + "}",
}

_REVIEW_TEXTS = [
    None,
    "",
    "　 \n\x85",
    "Not. Good app!",
    "The bike was NOT good, never dreadful; the fee was fair. The fee was outrageous!",
    "...!?",
    "a .b　。 c\r\nd e",
    "Ｆｅｅ ÉCRAN applause coffee",
    r"one\r\ntwo\\nthree\tfour {0} {1} %s A 'x'",
    "試験の文です。試験の文です。空の訳です。",
    "アプリの請求とブレーキ🚲𠮷",
    "no " * 2_001 + "good " * 3_000,
]

_TABLE_XML_TEMPLATE = "<w:tbl><w:tr><w:tc>{}</w:tc><w:tc>{}</w:tc></w:tr></w:tbl>"
_DOCUMENTS = {
    "_no body.docx": docx("", member="other.xml"),
    "ill-formed.docx": docx("<w:p>"),
    "cut: off.docx": docx(make_paragraph_xml("a"))[:60],
    ".empty": b"",
    "short.gz": b"PK",
    "blank.docx": docx(""),
    "../x.unfinished": docx(""),
    "": docx(""),
    "blank 約束 [copy].docx": docx(""),
    "breaks.docx": docx(
        make_paragraph_xml("\f", "Q&amp;A", "\f", "　", "\f", style="Heading2")
        + _TABLE_XML_TEMPLATE.format(
            make_paragraph_xml("a", "\f", "b"),
            make_paragraph_xml("c") + make_paragraph_xml("d"),
        )
    ),
}

_PAGE_TEXTS = [
    None,
    "",
    "   ",
    "\n" * 301,
    "x" * 300,
    "𠮷" * 301,
    " " * 400 + "late start" + " " * 400,
    "a\r\n\r\n" * 200,
    "# h\n\n" + "word " * 54 + "\n" + "y" * 271 + " " + "z" * 270,
]

_BASE_VECTOR = [float(i % 5) for i in range(64)]
_EMBEDDINGS = [
    _BASE_VECTOR,
    _BASE_VECTOR,
    [2 * x for x in _BASE_VECTOR],
    None,
    [0.0] * 64,
    _BASE_VECTOR[:63],
    [None, *_BASE_VECTOR[1:]],
    [float("nan"), *_BASE_VECTOR[1:]],
    [float("inf"), *_BASE_VECTOR[1:]],
    [3e38] * 64,
]


def _make_change_row(
    trip_number: int,
    version: int,
    op: str,
    changed_at: datetime,
    **extra_fields: object,
) -> dict:
    keys = {
        "trip_id": -trip_number,
        "version": version,
        "statement_id": f"odd-{version}",
    }
    return {**keys, "op": op, "changed_at": changed_at, **extra_fields}


def _make_chunk_row(
    doc_id: str,
    chunk_index: int,
    text: str | None,
    loaded_at: datetime,
    **extra_fields: object,
) -> dict:
    keys = {
        "doc_id": doc_id,
        "file_name": "odd.docx",
        "page_index": 10,
        "chunk_index": chunk_index,
    }
    return {**keys, "chunk_text": text, "loaded_at": loaded_at, **extra_fields}


EDGE_CASE_ROWS = {
    "trips": [
        {},
        {"starttime": datetime(1969, 12, 31, 23, 59, 59, 1), "tripduration": -1},
        {
            "starttime": datetime(2019, 3, 31, 23, 59, 59, 999_999),
            "tripduration": 2**31 - 1,
        },
        {
            "starttime": datetime(2019, 3, 1),
            "start_station_name": "%'s_",
            "usertype": "Subscriber",
        },
        *[
            {
                "starttime": DST_GAP_TIMESTAMP,
                "start_station_name": "𠮷",
                "tripduration": 7,
            }
        ]
        * 40,
        *[
            {
                "starttime": DST_GAP_TIMESTAMP,
                "start_station_name": "～",
                "end_station_id": 1,
            }
        ]
        * 40,
    ],
    "trip_changes": [
        _make_change_row(1, 900, "U", EARLY_TIMESTAMP, starttime=DST_GAP_TIMESTAMP),
        _make_change_row(1, 800, "D", LATE_TIMESTAMP),
        _make_change_row(2, 800, "D", LATE_TIMESTAMP),
        _make_change_row(3, 801, "X", LATE_TIMESTAMP, starttime=DST_GAP_TIMESTAMP),
        _make_change_row(3, 801, "X", LATE_TIMESTAMP, starttime=DST_GAP_TIMESTAMP),
        _make_change_row(4, 801, "I", LATE_TIMESTAMP),
    ],
    "statement_log": [
        {
            "query_id": f"odd-{n}",
            "session_id": -1,
            "start_time": EARLY_TIMESTAMP,
            "query_text": text,
        }
        for n, text in enumerate(
            ["update a", "update\nb", None, "UPDATE c", " update d", "e"]
        )
    ],
    "stage_files": [
        {
            "file_path": path,
            "stage_name": path.split("/")[0],
            "modified_at": EARLY_TIMESTAMP,
            "content": text,
        }
        for path, text in _FILES.items()
    ],
    "weather_json": [
        {"v": text, "loaded_at": LATE_TIMESTAMP}
        for text in [
            _OBSERVATION_JSON,
            _OBSERVATION_JSON,
            _OBSERVATION_JSON[:-1],
            '{"x": 1, "x": 2, ' + _OBSERVATION_JSON[1:],
            f"{_OBSERVATION_JSON} trailing",
            f"[{_OBSERVATION_JSON}]",
            "",
            json.dumps(_OBSERVATION | {"weatherCondition": None, "temp": " 1e1 "}),
            json.dumps(_OBSERVATION | {"weatherCondition": "", "station": 72502}),
            json.dumps(
                _OBSERVATION | {"obsTime": "2019-02-30T00:00:00", "prcp": "n/a"}
            ),
            json.dumps(_OBSERVATION | {"obsTime": "2019-03-31 23:59:59.999999"}),
            json.dumps({"Station": "72502"}),
        ]
    ],
    "reviews": [
        {
            "review_id": -n,
            "review_title": "{1}",
            "review_text": text,
            "review_date": date.max,
        }
        for n, text in enumerate(_REVIEW_TEXTS, 1)
    ],
    "review_terms": [
        {"term": "ＦＥＥ", "kind": "category", "topic": "金額関連", "weight": 9.0},
        {
            "term": "🚲",
            "kind": "category",
            "topic": "自転車の整備状態関連",
            "weight": -2.0,
        },
        {"term": "NO", "kind": "sentiment", "weight": -0.25},
        {"term": "fee", "kind": "aspect"},
    ],
    "translations": [
        {
            "source_text": source,
            "src": "ja",
            "dst": "en",
            "target_text": target,
            "updated_at": updated_at,
        }
        for source, target, updated_at in [
            ("試験の文です。", "An old app.", EARLY_TIMESTAMP),
            ("試験の文です。", "b is a good app.", LATE_TIMESTAMP),
            ("試験の文です。", "Z. The app is not", LATE_TIMESTAMP),
            ("試験の文です。", None, datetime.max),
            ("空の訳です。", "", LATE_TIMESTAMP),
        ]
    ],
    "terms_files": [
        {
            "doc_id": f"_odd/%2F {n}",
            "file_name": name,
            "modified_at": EARLY_TIMESTAMP,
            "content": content,
        }
        for n, (name, content) in enumerate(_DOCUMENTS.items())
    ],
    "terms_pages": [
        {
            "doc_id": "odd",
            "file_name": "odd",
            "page_index": n,
            "page_md": text,
            "loaded_at": EARLY_TIMESTAMP,
        }
        for n, text in enumerate(_PAGE_TEXTS)
    ],
    "terms_chunks": [
        *(
            _make_chunk_row(
                "𠮷",
                n,
                [None, "Odd odd 字"][n % 2],
                LATE_TIMESTAMP,
                keyword="",
                embedding=embedding,
            )
            for n, embedding in enumerate(_EMBEDDINGS)
        ),
        _make_chunk_row("～", 0, None, EARLY_TIMESTAMP),
        _make_chunk_row("～", 1, "before", EARLY_TIMESTAMP),
        _make_chunk_row("～", 2, "gone", EARLY_TIMESTAMP, embedding=_BASE_VECTOR),
        _make_chunk_row("～", 0, None, LATE_TIMESTAMP),
        *[
            _make_chunk_row(
                "～", 1, "ODD", LATE_TIMESTAMP, keyword="k", embedding=_BASE_VECTOR
            )
        ]
        * 2,
    ],
    "questions": [
        {"question_id": -n, "asked_at": DST_GAP_TIMESTAMP, **question}
        for n, question in enumerate(
            [
                *(
                    {"question": " odd {0} \\n 'q' ", "embedding": e}
                    for e in _EMBEDDINGS
                ),
                {"question": "odd", "embedding": _BASE_VECTOR, "page_filter": 10},
                {"question": "字", "embedding": _BASE_VECTOR, "page_filter": -1},
                {"question": "　\x85", "embedding": _BASE_VECTOR},
                {"embedding": _BASE_VECTOR},
            ],
            1,
        )
    ],
}
