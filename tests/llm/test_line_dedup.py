"""Tests for content-defined chunking of lines and chunk-level deduplication."""

from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from billsift.llm.line_dedup import (
    ChunkingConfig,
    find_repeated_chunks,
    remove_repeated_chunks,
    split_chunks,
)
from tests.llm.support import (
    documents,
    ids_and_texts,
    edge_case_rows,
    make_prose,
    read_sample_rows,
)
from tests.support import assert_same_rows


def lines(seed, count):
    return [make_prose(f"{seed}/{i}", 8) for i in range(count)]


PASSAGE = lines("passage", 40)
PARAGRAPH = make_prose("paragraph", 51)


def test_chunk_boundaries_are_shift_resistant(spark):
    rows = [
        (n, "\n".join([*lines(n, n), *PASSAGE, *lines(-n, 3)])) for n in range(1, 9)
    ]
    result = find_repeated_chunks(documents(spark, rows), ChunkingConfig(bridges=False))
    results_by_id = {row.doc_id: row for row in result.collect()}
    assert results_by_id[1].text == rows[0][1]
    for shift in range(2, 9):
        removed = results_by_id[shift].removed_lines
        assert len(removed) >= 32 and set(removed) <= set(range(shift, shift + 40))


def test_removes_entire_long_passage_at_any_wrap_width(spark):
    rows, expected = [], []
    for width in (1, 4, 13, 17, 26, 50, 51):
        words = make_prose(f"wrapped at {width}", 51).split()
        passage = [
            " ".join(words[i : i + width]) + f"/{width}" for i in range(0, 51, width)
        ]
        passage[0] = f" {passage[0]}\t" + "\n" * (len(passage) > 1)
        for copy_index in range(8):
            doc_id = 100 * width + copy_index
            before = lines(doc_id, copy_index)
            after = lines(-doc_id, 7 - copy_index)
            rows.append((doc_id, "\n".join([*before, *passage, *after])))
            expected.append(
                (doc_id, "\n".join([*before, *after])) if copy_index else rows[-1]
            )
    assert_same_rows(
        ids_and_texts(remove_repeated_chunks(documents(spark, rows))), expected
    )


@pytest.mark.usefixtures("at_any_size")
def test_deduplication_matches_sequential_pass_in_id_order(spark, small_dir):
    skewed_rows = (
        (1000 + n, "\n".join([make_prose(n, 5), *PASSAGE[:9], PARAGRAPH]))
        for n in range(100)
    )
    rows = [
        *read_sample_rows(small_dir),
        *skewed_rows,
        (2000, "\n".join(lines("twice", 12) * 2)),
    ]
    docs, texts = documents(spark, rows), dict(rows)
    spans, chunks_by_doc = set(), defaultdict(list)
    chunks_df = split_chunks(docs, ChunkingConfig(bridges=False))
    for doc_id, _, start, end, chunk in sorted(chunks_df.collect()):
        spans.add((doc_id, start, end))
        chunks_by_doc[doc_id].append(chunk)
    assert {
        doc_id: "\n".join(chunks) for doc_id, chunks in chunks_by_doc.items()
    } == texts

    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    for doc_id, doc_lines in lines_by_doc.items():
        word_lines = [
            line_no for line_no, line in enumerate(doc_lines) for _ in line.split()
        ]
        spans |= {
            (doc_id, first, last + 1)
            for first, last in zip(word_lines, word_lines[50:])
        }
    seen, duplicate_lines = set(), defaultdict(set)
    for doc_id, start, end in sorted(spans):
        chunk = tuple(lines_by_doc[doc_id][start:end])
        duplicate_lines[doc_id] |= set(range(start, end)) if chunk in seen else set()
        seen.add(chunk)

    def iter_retained_lines(doc_id):
        numbered_lines = enumerate(texts[doc_id].split("\n"))
        for is_duplicate, run in groupby(
            numbered_lines, lambda entry: entry[0] in duplicate_lines[doc_id]
        ):
            run = [line for _, line in run]
            word_counts = [len(line.split()) for line in run if line.strip()]
            if not (is_duplicate and (len(word_counts) >= 2 or sum(word_counts) > 50)):
                yield from run

    expected = [(doc_id, "\n".join(iter_retained_lines(doc_id))) for doc_id in texts]
    assert_same_rows(find_repeated_chunks(docs).select("doc_id", "text"), expected)


def test_removes_duplicate_paragraphs_and_documents_but_keeps_headings_and_edge_cases(
    spark,
):
    first = (1, f"Heading\n{PARAGRAPH}\n{make_prose(1)}")
    rows = [
        first,
        (2, f"Heading\n{make_prose(2)}\n{PARAGRAPH}\nEnd"),
        (3, first[1]),
        *edge_case_rows(),
    ]
    expected = [first, (2, f"Heading\n{make_prose(2)}\nEnd"), *edge_case_rows()]
    assert_same_rows(
        ids_and_texts(remove_repeated_chunks(documents(spark, rows))), expected
    )


def test_deduplicates_document_with_many_lines_in_one_pass(spark):
    long_text = "\n".join(map(str, range(60_000)))
    docs = documents(spark, [(1, long_text), (2, f"{long_text}\n{PARAGRAPH}")])
    actual = ids_and_texts(remove_repeated_chunks(docs))
    assert_same_rows(actual, [(1, long_text), (2, PARAGRAPH)])


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(0).cast("long"))
    rows = [(1, make_prose(1)), (2, make_prose(2)), (3, make_prose(1))]
    assert_same_rows(
        ids_and_texts(remove_repeated_chunks(documents(spark, rows))), rows[:2]
    )
