"""Tests for document parsing, chunking and the document indexing job."""

import html
import io
import json
import re
import zipfile
from collections import defaultdict
from contextlib import suppress
from itertools import pairwise
from unittest.mock import Mock
from xml.parsers import expat

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from spokework.documents import pages, queries
from spokework.documents.chunks import split_pages
from spokework.documents.indexing import index_uploads
from spokework.documents.splitters import MarkdownSplitter, SeparatorSplitter
from spokework.search.term_index import StoredTermIndex
from spokework.sources import docx as docx_reader
from tests import plain_readers as plain
from tests.support import assert_same_rows, docx, make_input_df, make_paragraph_xml

_SEPARATORS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\r\n",
    "\r\n\r\n",
    "\n \n",
    "\n\n# ",
    "\n## ",
    "　",
    " " * 310,
]
_LENGTH_STRATEGY = (
    st.integers(1, 12)
    | st.integers(1, 700)
    | st.sampled_from([29, 30, 31, 269, 270, 271])
)
_WORD_STRATEGY = st.tuples(
    st.sampled_from(_SEPARATORS), st.sampled_from("a字"), _LENGTH_STRATEGY
)
_TEXT_STRATEGY = st.lists(_WORD_STRATEGY, max_size=40).map(
    lambda parts: "".join(sep + char * length for sep, char, length in parts) + "\n"
)


class _InstanceCounter:
    """Mixin that counts the live instances of a class in the current process."""

    held = 0

    def __init__(self, _):
        type(self).held += 1

    def __del__(self):
        type(self).held -= 1


def _extract_pages_without_whitespace(content: bytes) -> list[str] | None:
    """Extract each page's text by regex and remove whitespace; return None if unreadable."""
    try:
        markup = zipfile.ZipFile(io.BytesIO(content)).read("word/document.xml").decode()
        expat.ParserCreate().Parse(markup, True)
    except (zipfile.BadZipFile, KeyError, expat.ExpatError):
        return None
    page_xmls = markup.split('<w:br w:type="page"/>')
    page_runs = (
        re.findall("<w:t(?: [^>]*)?>([^<]*)", page_xml) for page_xml in page_xmls
    )
    return ["".join(html.unescape("".join(runs)).split()) for runs in page_runs]


def _check_markdown_spans(text, spans):
    assert all(0 <= start < end <= min(start + 300, len(text)) for start, end in spans)
    assert len(spans) <= 2 + len(text) / 50
    assert len(text) > 300 or spans == [(0, len(text))]
    long_word_spans = [word.span() for word in re.finditer(r"\S{271,}", text)]
    for (start, end), (next_start, next_end) in pairwise(spans):
        assert start < next_start and end < next_end and end - next_start <= 30
        assert not text[end:next_start].strip()
        assert end - next_start == 30 or not any(
            a < end < b for a, b in long_word_spans
        )
    assert not (text[: spans[0][0]] + text[spans[-1][1] :]).strip()
    for separator in (r"\n\n", r"\r?\n\r?\n", r"\n\s*\n", r"\n", r"\s"):
        matches = re.finditer(separator, text)
        offsets = [
            0,
            *(offset for match in matches for offset in match.span()),
            len(text),
        ]
        for low, high in zip(offsets[::2], offsets[1::2]):
            if 0 < len(segment := text[low:high].strip()) <= 270:
                low = text.index(segment, low)
                assert any(
                    start <= low and low + len(segment) <= end for start, end in spans
                )


def _split_spans_by_separator(text):
    spans = []
    start = 0
    separators = ("\n\n", "\n", " ", "")
    while len(text) - start > 300:
        candidates = range(start + 300, start + 30, -1)
        ends = [
            end
            for sep in separators
            for end in candidates
            if text.endswith(sep, 0, end)
        ]
        spans.append((start, ends[0]))
        start = ends[0] - 30
    return [*spans, (start, len(text))]


def _validate_and_get_page_spans(chunks_df, given):
    """Validate chunk rows against the source pages and yield each page's text and spans."""
    chunks_by_page = defaultdict(list)
    for row in sorted(chunks_df.collect(), key=lambda row: row.chunk_index):
        chunks_by_page[row.doc_id, row.page_loaded_at, row.page_index].append(row)
    for page in given["terms_pages"]:
        if (text := page["page_md"] or "").strip(" "):
            rows = chunks_by_page.pop(
                (page["doc_id"], page["loaded_at"], page["page_index"])
            )
            spans = [
                (row.chunk_start, row.chunk_start + row.chunk_char_len) for row in rows
            ]
            assert [row.chunk_index for row in rows] == list(range(len(rows)))
            assert [row.chunk_text for row in rows] == [
                text[a:b].strip(" ") for a, b in spans
            ]
            yield text, spans
    assert not chunks_by_page


@settings(max_examples=500, deadline=None, database=None)
@for_all(_TEXT_STRATEGY)
def test_markdown_spans_are_bounded_and_do_not_split_short_segments(text):
    _check_markdown_spans(text, list(MarkdownSplitter().spans(text)))


@settings(max_examples=200, deadline=None, database=None)
@for_all(_TEXT_STRATEGY)
def test_separator_spans_match_brute_force_reference(text):
    assert list(SeparatorSplitter().spans(text)) == _split_spans_by_separator(text)


@pytest.mark.parametrize(
    ("better", "worse"), [("\n\n# ", "\n\n"), ("\n\n", "\n"), ("\n", " ")], ids=repr
)
def test_markdown_splitter_prefers_higher_priority_boundary(better, worse):
    text = "a" * 120 + better + "b" * 120 + worse + "c" * 200
    assert next(MarkdownSplitter().spans(text)) == (0, 120)


@pytest.mark.parametrize("splitter", [MarkdownSplitter, SeparatorSplitter])
@pytest.mark.parametrize("overlap", [-1, 10, 11])
def test_splitter_rejects_out_of_range_overlap(splitter, overlap):
    with pytest.raises(ValueError):
        splitter(10, overlap)


def test_stored_markdown_chunks_satisfy_span_invariants(spark, data_dir, given):
    for text, spans in _validate_and_get_page_spans(
        queries.chunk_pages(spark, data_dir), given
    ):
        _check_markdown_spans(text, spans)


def test_stored_separator_chunks_match_brute_force_reference(spark, data_dir, given):
    for text, spans in _validate_and_get_page_spans(
        queries.chunk_pages_by_separators(spark, data_dir), given
    ):
        assert spans == _split_spans_by_separator(text)


def test_parsed_pages_contain_all_document_text(spark, data_dir, given):
    parsed_rows = queries.parse_documents(spark, data_dir).collect()
    expected = [
        (file["doc_id"], index, file["file_name"], len(texts), text)
        for file in given["terms_files"]
        if (texts := _extract_pages_without_whitespace(file["content"]))
        for index, text in enumerate(texts)
    ]
    assert_same_rows([row[:5] for row in parsed_rows], expected)
    for row in parsed_rows:
        assert re.sub(r"[\s#|-]", "", row.page_md) == re.sub("[#|-]", "", row.bare_text)
        assert bool(row.page_md) == bool(row.bare_text)


def test_renders_headings_bullets_and_table_rows_as_markdown(spark):
    cells = "".join(
        f"<w:tc>{make_paragraph_xml(text)}</w:tc>" for text in ("fee", "1 | 2")
    )
    body = (
        make_paragraph_xml("Ter", "ms", style="Heading1")
        + make_paragraph_xml("a", "\t", "b  c", "\n", "d", "\f", "e")
        + make_paragraph_xml("item", style="ListBullet")
        + f"<w:tbl><w:tr>{cells}</w:tr></w:tbl>"
    )
    files_df = make_input_df(
        spark, "terms_files", [{"doc_id": "d", "content": docx(body)}]
    )
    first, second = "# Terms\n\na\tb  c\nd", "e\n\n- item\n\n| fee | 1 \\| 2 |"
    assert [row.page_md for row in pages.split_documents(files_df).collect()] == [
        first,
        second,
    ]
    unsplit_df = pages.split_documents(files_df, page_split=False).select(
        "page_count", "page_md"
    )
    assert_same_rows(unsplit_df, [(1, f"{first}\n{second}")])


def test_parser_results_are_unwrapped_once_and_flattened(spark, data_dir, given):
    expected = []
    for path, content in plain.get_staged_files(given, "parsed"):
        with suppress(ValueError):
            result = json.loads(content)
            result = json.loads(result) if isinstance(result, str) else result
            if isinstance(result, dict) and isinstance(result.get("pages"), list):
                count = plain.get_json_field(result.get("metadata"), "pageCount", "int")
                for pos, page in enumerate(result["pages"]):
                    index = plain.get_json_field(page, "index", "int")
                    expected.append(
                        (path, pos, index, plain.get_json_field(page, "content"), count)
                    )
    loaded_rows = queries.load_parsed_pages(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in loaded_rows], expected)
    (loaded_at,) = {row.loaded_at for row in loaded_rows}
    assert loaded_at is not None


def test_parser_results_without_pages_are_rejected(spark, database):
    # Synthetic inputs: an error object and truncated JSON.
    results = [
        {"file_path": "a", "content": '{"error": "x"}'},
        {"file_path": "b", "content": "{"},
    ]
    pages.load_parser_results(
        make_input_df(spark, "stage_files", results), f"{database}.pages"
    )
    rejected_df = spark.table(f"{database}.pages_rejected")
    assert_same_rows(rejected_df, [("a", "no pages"), ("b", "malformed JSON")])


def test_very_long_page_is_loaded_with_other_pages(spark, database):
    content = json.dumps({"pages": [{"content": "x" * 21_000_000}, {"content": "y"}]})
    results_df = make_input_df(
        spark, "stage_files", [{"file_path": "a", "content": content}]
    )
    pages.load_parser_results(results_df, f"{database}.pages")
    lengths_df = spark.table(f"{database}.pages").selectExpr("length(page_md)")
    assert_same_rows(lengths_df, [(21_000_000,), (1,)])


def test_docx_reader_handles_large_body_and_propagates_memory_error(monkeypatch):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        with archive.open("word/document.xml", "w") as body:
            body.write(b"<document>")
            for _ in range(520):
                body.write(b"<p><t>a</t><drawing>" + b" " * 2**20 + b"</drawing></p>")
            body.write(
                b"<p>"
                + b"<r>" * 5_000
                + b"<t>b</t>"
                + b"</r>" * 5_000
                + b"</p></document>"
            )
    assert docx_reader._read(buffer.getvalue())[0] == "a" * 520 + "b"
    monkeypatch.setattr(docx_reader, "_block", Mock(side_effect=MemoryError))
    with pytest.raises(MemoryError):
        docx_reader._read(docx(make_paragraph_xml("a")))


def test_parsing_bounds_documents_in_memory_per_task(spark, monkeypatch):
    original_read = docx_reader._read

    class CountedStr(_InstanceCounter, str):
        pass

    def read_and_count(content):
        text, markdown, _ = original_read(content)
        return CountedStr(text * 100_000), markdown, str(CountedStr.held)

    monkeypatch.setattr(docx_reader, "_read", read_and_count)
    rows = [
        {"doc_id": f"{n:03}", "content": docx(make_paragraph_xml(f"{n:03}"))}
        for n in range(200)
    ]
    files_df = make_input_df(spark, "terms_files", rows).coalesce(1)
    parsed_df = files_df.withColumn(
        "body", docx_reader.parse_docx_body(files_df.content)
    )
    actual = parsed_df.selectExpr(
        "doc_id", "body.markdown", "length(body.plain)", "body.reason"
    )
    actual = actual.collect()
    expected = [(row["doc_id"], row["doc_id"], 300_000) for row in rows]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(int(row.reason) for row in actual) <= 30


def test_chunking_bounds_pages_in_memory_per_task(spark):
    class CountedInt(_InstanceCounter, int):
        pass

    class CountingSplitter(MarkdownSplitter):
        def spans(self, text):
            yield CountedInt(0), len(text)
            yield CountedInt.held, CountedInt.held + 1

    rows = [{"doc_id": f"{n:03}", "page_md": f"{n:03}" * 100_000} for n in range(100)]
    chunks_df = split_pages(
        make_input_df(spark, "terms_pages", rows).coalesce(1), CountingSplitter()
    )
    actual = chunks_df.selectExpr(
        "doc_id", "left(chunk_text, 3)", "chunk_char_len", "chunk_start"
    )
    actual = actual.collect()
    expected = [(row["doc_id"], row["doc_id"], 300_000, 0) for row in rows]
    assert_same_rows([row for row in actual if row.chunk_start == 0], expected)
    assert max(row.chunk_start for row in actual) <= 30


def test_indexing_job_reports_on_every_file(spark, data_dir, given):
    report = {
        row.doc_id: row for row in queries.index_documents(spark, data_dir).collect()
    }
    assert len(report) == len(given["terms_files"])
    for file in given["terms_files"]:
        row, texts = (
            report[file["doc_id"]],
            _extract_pages_without_whitespace(file["content"]) or [],
        )
        counts = len(texts), sum(map(bool, texts)), sum(map(len, texts))
        assert row[1:6] == (
            file["file_name"],
            "indexed" if texts else "rejected",
            *counts,
        )
        assert (
            row.indexed_chunks
            == row.chunk_count
            >= max(row.text_pages, row.text_chars / 300)
        )


def test_indexing_job_is_idempotent_and_builds_searchable_index(
    spark, database, tmp_path
):
    for doc_id, content in {
        "a": docx(make_paragraph_xml("Helmets", "\f", "Locks")),
        "b": b"",
    }.items():
        (tmp_path / "in" / doc_id).mkdir(parents=True)
        (tmp_path / "in" / doc_id / "terms.docx").write_bytes(content)
    for _ in range(2):
        report_df = index_uploads(
            spark, f"{tmp_path}/in", database, f"{tmp_path}/index"
        )
    counts_df = report_df.select("doc_id", "page_count", "chunk_count")
    assert_same_rows(counts_df, [("a", 2, 2), ("b", 0, 0)])
    (rejected_row,) = spark.table(f"{database}.pages_rejected").collect()
    assert rejected_row.reason.startswith("BadZipFile")
    assert all(
        spark.table(f"{database}.{name}").first().loaded_at
        for name in ("pages", "chunks")
    )
    questions_df = make_input_df(
        spark, "questions", [{"question_id": 1, "question": "locks?"}]
    )
    hits_df = StoredTermIndex(spark, f"{tmp_path}/index").load().search(questions_df)
    assert_same_rows(hits_df, [(1, 1, "a", 1, 0, 1.0)])
