import pytest
from pyspark.sql.functions import array, length, lit

from starloom.llm import repeats
from starloom.llm.minhash import LshBanding
from starloom.llm.queries import read, repeated_passages
from starloom.llm.repeats import find_repeats, remove_repeats
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    components,
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def reference_remaining_words(rows):
    """Return each document's words after brute-force deduplication of all windows and paragraph pairs."""
    doc_paragraphs = {
        i: [tuple(line.split()) for line in text.encode().lower().split(b"\n")]
        for i, text in sorted(rows)
    }
    first_doc_by_paragraph = {}
    for i, paragraphs in doc_paragraphs.items():
        for paragraph in paragraphs:
            if len(paragraph) >= 5:
                first_doc_by_paragraph.setdefault(paragraph, i)
    paragraphs = list(first_doc_by_paragraph)
    shingles = [{hash(p[k : k + 5]) for k in range(len(p) - 4)} for p in paragraphs]

    def is_similar(a, b):
        return not shingles[a].isdisjoint(shingles[b]) and 5 * len(
            shingles[a] & shingles[b]
        ) >= 4 * len(shingles[a] | shingles[b])

    groups = components(range(len(paragraphs)), is_similar)
    canonical_doc_ids = {
        paragraphs[p]: min(first_doc_by_paragraph[paragraphs[other]] for other in group)
        for p, group in groups.items()
    }
    first_doc_by_window, remaining_words = {}, {}
    for i, paragraphs in doc_paragraphs.items():
        words = [word for paragraph in paragraphs for word in paragraph]
        removed = [
            len(paragraph) >= 50 and canonical_doc_ids[paragraph] != i
            for paragraph in paragraphs
            for _ in paragraph
        ]
        for k in range(len(words) - 49):
            if first_doc_by_window.setdefault(tuple(words[k : k + 50]), i) != i:
                removed[k : k + 50] = [True] * 50
        remaining_words[i] = [
            word
            for word, is_removed in zip(words, removed, strict=True)
            if not is_removed
        ]
    return remaining_words


def assert_matches_reference(actual, rows):
    assert {
        row.doc_id: row.text.encode().lower().split() for row in actual
    } == reference_remaining_words(rows)


def test_removes_only_long_cross_document_duplicates(spark):
    passage = generate_text("passage", 50)
    paragraph = generate_text("paragraph", 200)
    short = generate_text("short", 49)
    words = paragraph.split()
    near_duplicate = " ".join(
        "changed" if index % 45 == 44 else word for index, word in enumerate(words)
    )
    rows = [
        (1, f"{passage}\n{paragraph}\n{short}"),
        (2, f"before {passage.replace(' ', chr(10), 9)} after"),
        (3, f"head\n{near_duplicate}\ntail"),
        (4, f"{generate_text(4, 20)} {short} end"),
        (5, f"{generate_text(5, 80)}\n{generate_text(5, 80)}"),
        (6, f"é {passage} {generate_text(6, 40)}"),
        (None, f"{passage} {generate_text('unnamed', 40)}"),
    ]
    actual = {row.doc_id: row for row in find_repeats(documents(spark, rows)).collect()}
    expected_changes = {
        2: "before\nafter",
        3: "head\ntail",
        6: f"é {generate_text(6, 40)}",
        None: generate_text("unnamed", 40),
    }
    assert {i: row.text for i, row in actual.items()} == dict(rows) | expected_changes
    assert {i for i, row in actual.items() if row.shares_text} == {1, 2, 3, 6, None}
    assert (actual[6].removed_words, actual[6].removed_spans) == (
        50,
        [(3, 3 + len(passage.encode()))],
    )
    assert [(actual[i].paragraph_words, actual[i].window_words) for i in (2, 3)] == [
        (0, 50),
        (200, 0),
    ]


def test_short_paragraphs_are_clustered_but_not_removed(spark):
    short = generate_text("short", 48)
    line = generate_text("line", 6)
    rows = [
        (1, f"{short}\n{line}"),
        (2, f"mine\n{short} and two"),
        (3, f"{line}\nmine\nnew {short}"),
    ]
    docs = documents(spark, rows).withColumn("n_chars", array(lit(1)))
    actual = sorted(find_repeats(docs).collect())
    assert [
        (row.shares_text, row.paragraph_words, row.known_paragraphs) for row in actual
    ] == [
        (True, 0, 0),
        (True, 50, 1),
        (False, 0, 2),
    ]
    assert sorted(remove_repeats(docs).select("doc_id", "text", "n_chars").collect())[
        1
    ] == (2, "mine", [1])


def test_skewed_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TILE_SIZE", 4)
    rows = [
        (i, apply_random_edits(generate_text("copy", 130), 1 + i % 5, i))
        for i in range(50)
    ]
    rows += [
        (
            50 + i,
            f"{generate_text(i, i)} {generate_text('pasted', 45)} {generate_text(-i, 6)}",
        )
        for i in range(30)
    ]
    assert_matches_reference(find_repeats(documents(spark, rows)).collect(), rows)


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    rows = [
        tuple(row) for row in read(spark, small_dir).select("doc_id", "text").collect()
    ]
    assert_matches_reference(repeated_passages(spark, small_dir).collect(), rows)


def test_remove_repeats_preserves_extra_columns_and_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = documents(
        spark,
        [*rows, (20, generate_text(7, 60)), (21, generate_text(7, 60) + "\nmine")],
    )
    deduplicated_df = remove_repeats(
        docs.withColumn("n_chars", length("text").cast("long"))
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_chars",
    ]
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    expected = [
        (i, text, "mine", None if text is None else len(text))
        for i, text in [*rows, (21, "mine")]
    ]
    assert sort_rows(
        deduplicated_df.select("doc_id", "text", "cut", "n_chars").collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("similarity", "recall"), [(0.8, 0.999), (0.9, 0.99), (0.5, 0.95)]
)
def test_tuned_banding_meets_target_recall(similarity, recall):
    banding = LshBanding.tuned(similarity, recall, 64)
    assert banding.n_bands * banding.rows <= 64
    assert 1 - (1 - similarity**banding.rows) ** banding.n_bands >= recall
