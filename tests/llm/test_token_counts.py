import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from sentencepiece import SentencePieceProcessor

from starloom.llm.normaliser import MODEL_NORMALIZER, REMOVE_EXTRA_SPACES
from starloom.llm.queries import PIECE_MODEL, read, token_counts
from starloom.llm.token_counts import (
    PrefixTokenCounter,
    chars_within_budget,
    compare_budgets,
    count_prefix_tokens,
    tokens_in_prefix,
    truncate_to_budget,
)
from starloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def counter(library):
    return PrefixTokenCounter(library.serialized_model_proto())


def encode_every_prefix(library, text):
    return [len(library.encode(text[:size])) for size in range(len(text) + 1)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(max_size=20) | st.text(" ▁=-.ae\n0é门", max_size=60),
        min_size=1,
        max_size=3,
    )
)
def test_prefix_counts_match_sentencepiece(library, counter, texts):
    assert counter.tables(pa.array(texts)).to_pylist() == [
        encode_every_prefix(library, text) for text in texts
    ]


def test_prefix_counts_for_concatenated_pieces_and_repeated_characters(
    library, counter
):
    rng = random.Random(0)
    texts = [
        "".join(library.id_to_piece(rng.choices(range(32_000), k=3)))
        for _ in range(3_000)
    ]
    texts += [character * 70 + "a" for character in " -=*a.#"]
    assert counter.tables(pa.array(texts)).to_pylist() == [
        encode_every_prefix(library, text) for text in texts
    ]


def test_count_prefix_tokens_handles_edge_cases_and_empty_input(spark, path, library):
    counts_df = count_prefix_tokens(documents(spark, make_edge_case_rows()), path)
    actual_df = counts_df.select(
        "doc_id",
        "n_bytes",
        F.size("prefix_tokens") - 1,
        tokens_in_prefix(col("prefix_tokens")),
    )
    texts = [(i, text or "") for i, text in make_edge_case_rows()]
    expected = [
        (i, len(text.encode()), len(text), len(library.encode(text)))
        for i, text in texts
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
    assert count_prefix_tokens(documents(spark, []), path).collect() == []


def test_prefix_and_budget_lookups_handle_non_monotonic_counts(spark, path, library):
    text = "Internationalization requires  understanding 𝔘"
    counts = encode_every_prefix(library, text)
    assert counts != sorted(counts)
    prefix_tokens, n = col("prefix_tokens"), col("n")
    lookups_df = count_prefix_tokens(documents(spark, [(1, text)]), path).withColumn(
        "n", explode(lit(list(range(-1, 60))))
    )
    for n, n_tokens, n_chars in lookups_df.select(
        n, tokens_in_prefix(prefix_tokens, n), chars_within_budget(prefix_tokens, n)
    ).collect():
        assert n_tokens == len(library.encode(text[: max(n, 0)]))
        assert n_chars == max(
            (size for size, count in enumerate(counts) if count <= n), default=0
        )


def test_truncation_keeps_longest_prefix_within_budget(spark, path, library):
    def find_longest_prefix(text):
        return text[
            : max(
                size
                for size, n in enumerate(encode_every_prefix(library, text[:200]))
                if n <= 6
            )
        ]

    truncated_df = truncate_to_budget(
        documents(spark, make_edge_case_rows()).withColumn("prefix_tokens", lit(0)),
        path,
        6,
    )
    assert truncated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "prefix_tokens",
    ]
    expected = [
        (i, text and find_longest_prefix(text)) for i, text in make_edge_case_rows()
    ]
    assert sort_rows(truncated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_compare_budgets_matches_truncating_and_reencoding(spark, path, library):
    texts = [
        None,
        "",
        "Internationalization requires  understanding 𝔘",
        *["one two three four five"] * 2,
    ]
    prefix_counts = [encode_every_prefix(library, text or "") for text in texts]

    def compute_expected_totals(budget):
        truncations = [
            (counts, max(size for size, n in enumerate(counts) if n <= budget))
            for counts in prefix_counts
        ]
        doc_stats = [
            (1, size < len(counts) - 1, counts[-1], counts[size], len(counts) - 1, size)
            for counts, size in truncations
        ]
        return budget, *map(sum, zip(*doc_stats))

    counts_df = count_prefix_tokens(
        documents(spark, list(enumerate(texts))), path
    ).withColumn("max_tokens", lit("mine"))
    assert sorted(compare_budgets(counts_df, [3, 0, 5, 3, 99]).collect()) == [
        compute_expected_totals(n) for n in (0, 3, 5, 99)
    ]
    assert compare_budgets(counts_df.limit(0), [3]).collect() == []


def test_rejects_model_with_input_normalisation(spark, library, tmp_path):
    remove_extra_spaces_proto = bytes(
        [MODEL_NORMALIZER << 3 | 2, 2, REMOVE_EXTRA_SPACES << 3, 1]
    )
    (tmp_path / "model").write_bytes(
        library.serialized_model_proto() + remove_extra_spaces_proto
    )
    with pytest.raises(ValueError, match="no normalisation"):
        count_prefix_tokens(documents(spark, []), str(tmp_path / "model"))


def test_token_counts_query_matches_sentencepiece(spark, medium_dir, library):
    actual = {row.doc_id: row for row in token_counts(spark, medium_dir).collect()}
    docs = read(spark, medium_dir).collect()
    assert len(actual) == len(docs) and any(row.over_limit for row in actual.values())
    for doc in docs:
        row, n_tokens = actual[doc.doc_id], len(library.encode(doc.text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(doc.text.encode()),
            n_tokens,
            n_tokens > 4096,
        )
        if row.over_limit:
            tokens_at_cutoff, tokens_past_cutoff = (
                len(library.encode(doc.text[: row.chars_within_limit + extra]))
                for extra in (0, 1)
            )
            assert tokens_at_cutoff <= 4096 < tokens_past_cutoff
