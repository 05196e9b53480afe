from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starloom.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from starloom.llm.queries import PIECE_MODEL, piece_round_trip, read
from starloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import documents, sort_rows, make_edge_case_rows

TEXT_STRATEGY = st.text(" \t\nabeA.▁ﬁ①㍿́ ​　ｶﾞ𝔘é한하\x01´", max_size=24)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(
    scope="module", params=["as is", "compatibility forms", "folded and trimmed"]
)
def encoder(request, path):
    """Build an encoder from the model, either unmodified or with a precompiled normalization map appended."""
    model = Path(path).read_bytes()
    if request.param != "as is":
        fold_and_trim = request.param == "folded and trimmed"
        normalizer = SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf" if fold_and_trim else "nfkc",
            add_dummy_prefix=True,
            escape_whitespaces=True,
            remove_extra_whitespaces=fold_and_trim,
        )
        model += normalizer.serialized_model_proto()
    return PieceEncoder(model)


@settings(deadline=None, max_examples=300)
@given(text=TEXT_STRATEGY)
def test_ids_and_spans_match_sentencepiece(encoder, text):
    ((ids, offsets),) = encoder.encode([text.encode()])
    expected = encoder.processor.encode_as_proto(text).pieces
    assert ids.tolist() == [piece.id for piece in expected]
    assert list(zip(offsets.tolist(), offsets[1:].tolist(), strict=False)) == [
        (p.begin, p.end) for p in expected
    ]


def test_edge_case_documents_round_trip(spark, path, library):
    rows = make_edge_case_rows()
    encoded_df = encode_pieces(documents(spark, rows), path, decode=True)
    expected_ids = [(i, library.encode(text or "")) for i, text in rows]
    assert sort_rows(encoded_df.select("doc_id", "ids").collect()) == sort_rows(
        expected_ids
    )
    expected_texts = sort_rows(
        (i, library.decode(ids) if ids else "") for i, ids in expected_ids
    )
    assert sort_rows(encoded_df.select("doc_id", "decoded").collect()) == expected_texts
    assert sort_rows(decode_pieces(encoded_df, path).collect()) == expected_texts


def test_spans_are_byte_offsets_into_source_text(spark, path):
    (row,) = encode_pieces(documents(spark, [(1, "héllo world")]), path).collect()
    source = "héllo world".encode()
    assert [
        source[start:end].decode()
        for start, end in zip(row.starts, row.ends, strict=True)
    ] == ["h", "é", "ll", "o", " world"]


def test_empty_input_and_null_token_ids(spark, path):
    assert encode_pieces(documents(spark, []), path).collect() == []
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None])], "doc_id long, ids array<int>"
    )
    assert sort_rows(decode_pieces(encoded_df, path).collect()) == [(1, ""), (2, "")]


def test_corpus_round_trip_digests_match_sentencepiece(spark, small_dir, library):
    expected = []
    for row in read(spark, small_dir).collect():
        ids = library.encode(row.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )
        expected.append((row.doc_id, len(ids), *digests, len(row.text.encode())))
    assert sort_rows(piece_round_trip(spark, small_dir).collect()) == sort_rows(
        expected
    )
