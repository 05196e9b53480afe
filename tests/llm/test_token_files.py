import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from starloom.llm import simple8b, vocabulary, word_table
from starloom.llm.queries import WORD_TOKENIZER, export_token_ids, read
from starloom.llm.token_files import _build_encoder, read_token_files, write_token_files
from starloom.llm.vocabulary import WordCache, resolve_tokenizer_path
from tests.llm.support import documents, sort_rows, make_edge_case_rows

RUNS_STRATEGY = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)


@settings(deadline=None, max_examples=60)
@given(RUNS_STRATEGY, st.integers(0, 3000), st.integers(0, 3000))
def test_simple8b_round_trips_any_range(runs, start, length):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(0, 2**bits, n) for bits, n in runs)]
    ).astype(np.uint32)
    packed = simple8b.pack(ids)
    assert simple8b.unpack(packed).tolist() == ids.tolist()
    assert (
        simple8b.unpack(packed, start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


def test_simple8b_adapts_selectors_and_escapes_outliers():
    assert len(simple8b.pack(np.zeros(960, np.uint32)).words) == 4
    ids = np.full(1000, 5, np.uint32)
    ids[::100] = 2**32 - 1
    packed = simple8b.pack(ids)
    assert (len(packed.words), len(packed.escapes)) == (50, 10)


def test_word_cache_encodes_all_words_when_full(monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_CACHED_WORDS", 1)
    cache = WordCache(lambda words: [word.upper() for word in words])
    for _ in range(2):
        assert cache.encode([[b"a", b"b"], [], [b"c", b"a"]]) == [b"AB", b"", b"CA"]


@pytest.mark.parametrize(
    "limit, value",
    [("SLOT_BITS", 22), ("SLOT_BITS", 1), ("MAX_WORDS", 2), ("MAX_IDS", 2)],
)
def test_word_table_distinguishes_words_at_any_capacity(monkeypatch, limit, value):
    def encode_as_bytes(words):
        return np.array(list(b"".join(words)), "<u4"), np.array(
            [len(word) for word in words], np.int64
        )

    monkeypatch.setattr(word_table, limit, value)
    table = word_table.WordTable(encode_as_bytes)
    words = [
        b"a",
        b"a\0",
        b"\0",
        b"x" * 8,
        b"x" * 9,
        b"x" * 16,
        b"x" * 17,
        b"x" * 16 + b"y",
        b"a",
    ]
    for batch in (words, [], words[::-1], words):
        bounds = np.cumsum([0, *map(len, batch)])
        ids, offsets = table.encode(b"".join(batch), bounds[:-1], bounds[1:])
        assert (ids.tolist(), offsets.tolist()) == (
            list(b"".join(batch)),
            bounds.tolist(),
        )


def test_word_table_encodes_each_word_once():
    encoded_words = []

    def record_and_encode(words):
        encoded_words.extend(words)
        return np.ones(len(words), "<u4"), np.ones(len(words), np.int64)

    table = word_table.WordTable(record_and_encode)
    for _ in range(2):
        table.encode(b"to be to", np.array([0, 3, 6]), np.array([2, 5, 8]))
    assert encoded_words == [b"to", b"be"]


@pytest.fixture(scope="module")
def encoders():
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    return _build_encoder(Path(path).read_bytes()), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=300)
@given(text=st.text(" \n\x1f\u00a0\u0301aAsSéÉßÿ×İΣ'.,!|<>7", max_size=14))
def test_cached_encoder_matches_reference_tokenizer(encoders, text):
    cached_encoder, tokenizer = encoders
    (ids,) = cached_encoder([text.encode()])
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_files_store_tokenizer_ids_in_doc_id_order(spark, output, name):
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    write_token_files(
        documents(spark, rows), output, resolve_tokenizer_path(name), end_id=1
    )
    stored = read_token_files(spark, output).orderBy("start").collect()
    expected = [
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for i, text in rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(expected)
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0] + [row.n_tokens for row in stored[:-1]]
    ).tolist()


def test_duplicate_doc_ids_are_ordered_by_text_hash(spark, output):
    texts = [f"text number {n}" for n in range(30)]
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        documents(spark, [(5, text) for text in texts]), output, path, end_id=1
    )
    texts.sort(
        key=lambda text: int.from_bytes(
            xxh64_digest(text.encode(), seed=42), signed=True
        )
    )
    expected = [
        [*encoding.ids, 1]
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        row.ids for row in read_token_files(spark, output).orderBy("start").collect()
    ] == expected


def test_reader_ignores_orphan_files_and_detects_corruption(spark, output):
    write_token_files(
        documents(spark, [(1, "some text")]),
        output,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    (file,) = Path(output).glob("*.s8b")
    Path(output, "tokens-000000-lost-attempt.s8b").write_bytes(file.read_bytes())
    assert read_token_files(spark, output).count() == 1
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, output).collect()


def test_empty_input_returns_no_rows(spark, output):
    write_token_files(
        documents(spark, []), output, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    assert read_token_files(spark, output).collect() == []


def test_export_reports_offsets_and_checksums(spark, small_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = []
    start = 0
    for row in read(spark, small_dir).orderBy("doc_id").collect():
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sort_rows(export_token_ids(spark, small_dir).collect()) == sort_rows(
        expected
    )
