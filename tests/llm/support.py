"""Small test corpora and brute-force helpers. All texts are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "document",
    "rank",
    "node",
    "cut",
    "cut_rank",
    "p",
    "key",
    "score",
    "fingerprint",
    "coverage",
)


def generate_text(seed, n_words):
    """Generate random lowercase words with no accidental overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvwé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(rng.random(), 1)
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with null, blank and very long texts, unusual characters, a duplicate row, and duplicate and null IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "two WORDS"),
        (6, "Ünï code ﬁ ▁mark 𝔘 é İ \x00 <|endoftext|> it's 3.14\x1f!"),
        (7, generate_text(7, 60)),
        (7, generate_text(7, 60)),
        (8, generate_text(8, 30)),
        (8, generate_text(9, 30)),
        (None, generate_text(10, 20)),
        (-5, "  leading and   trailing  \n"),
        (2**62, "x" * 70_000),
        (9, "\n".join(generate_text(f"long {line}", 400) for line in range(420))),
    ]


def documents(spark, rows, extra_columns=True):
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(3)
    return (
        docs.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))
        if extra_columns
        else docs
    )


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def components(nodes, is_linked):
    """Map each node to its connected component by testing every pair."""
    component_by_node = {node: {node} for node in nodes}
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if component_by_node[a] is not component_by_node[b] and is_linked(a, b):
                merged = component_by_node[a] | component_by_node[b]
                component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
