import random
import re
from collections import Counter

from starloom.llm import decontamination
from starloom.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    find_contamination,
)
from starloom.llm.queries import benchmark_leaks, read
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

# All benchmark questions are synthetic.
QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to school, while {b} walks {y} {unit} to the library. "
    "If {c} gives {d} a head start of {z} minutes, how much farther does {e} walk?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    a="Anna", b="Omar", c="Anna", d="Omar", e="Anna", x=3, y=4.5, z=10, unit="km"
)
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, "which planet lies closest inward"),
    (3, "too short"),
    (4, None),
    (5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (None, generate_text("unnamed item", 20)),
]


def benchmark(spark, rows=BENCHMARK):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "0 AS size", "0 AS key"
    )


def test_detects_verbatim_copies_and_consistent_variants(spark):
    variant = QUESTION_TEMPLATE.format(
        a="Li",
        b="Zoë",
        c="Li",
        d="Zoë",
        e="Li",
        x="seven",
        y="1,200",
        z=2,
        unit="miles",
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        a="Li", b="Zoë", c="Tom", d="Eve", e="Max", x=7, y=8, z=2, unit="miles"
    )
    cases = {
        1: (BENCHMARK_ITEM, [1], False),
        2: (BENCHMARK_ITEM.upper().replace(" ", "\n"), [1], False),
        3: (variant, [1], True),
        4: (inconsistent_variant, None, False),
        5: (" ".join(BENCHMARK_ITEM.split()[3:18]), [1], False),
        6: (" ".join(BENCHMARK_ITEM.split()[:9]), None, False),
        7: (
            f"which planet lies closest inward? {BENCHMARK_ITEM.lower()}",
            [1, 2],
            False,
        ),
        8: ("too long " + " ".join(map(str, range(20, 60))), None, False),
        9: (" ".join(map(str, range(40))), [5], False),
        10: (generate_text("unnamed item", 20), [], False),
        11: (f"{generate_text(0, 50_000)} {variant}", [1], True),
        12: ("Too short!", [3], False),
    }
    rows = [
        (i, f"{generate_text(i, 30)} {text} {generate_text(-i, 30)}")
        for i, (text, _, _) in cases.items()
    ]
    actual = find_contamination(documents(spark, rows), benchmark(spark)).collect()
    assert {
        row.doc_id: (row.contaminated, row.item_ids, row.reparameterised)
        for row in actual
    } == {
        i: (item_ids is not None, item_ids or [], reparameterised)
        for i, (_, item_ids, reparameterised) in cases.items()
    }
    assert {row.doc_id for row in actual if row.coverage == 1} == {
        1,
        2,
        3,
        7,
        9,
        10,
        11,
        12,
    }


def test_detects_short_unsegmented_and_arithmetic_items_but_ignores_boilerplate(spark):
    instruction = "Read the following question carefully and then choose the single best answer from the options below."
    chinese_template = "小明有{}个苹果，他给了小红{}个，请问小明还剩下几个苹果？"
    arithmetic_template = "What is {} + {} * {} - {} / {} + {}?"
    shopping_template = "Ben buys {} red apples and {} ripe pears at the weekly market, so how much fruit does he carry home?"
    items = [
        (1, chinese_template.format(5, 2)),
        (2, "Define photosynthesis briefly"),
        (3, arithmetic_template.format(12, 35, 4, 18, 3, 7)),
    ]
    items += [(4, "Paris is in France"), (5, f"{instruction} Why?")]
    items += [
        (100 + i, f"{instruction} {generate_text(f'question {i}', 9)}")
        for i in range(300)
    ]
    items += [(500 + i, shopping_template.format(i, 1000 + i)) for i in range(40)]
    cases = {
        f"今天的作业是{chinese_template.format(5, 2)}谢谢": ([1], False),
        chinese_template.format(40, 13): ([1], True),
        "define Photosynthesis, briefly": ([2], False),
        "Define respiration briefly": ([], False),
        arithmetic_template.format(5, 5, 91, 60, 2, 11): ([3], True),
        "What is 12 * 35 + 4 / 18 - 3 * 7?": ([], False),
        "Paris is in France": ([4], False),
        "Bob is in Leeds": ([], False),
        instruction: ([], False),
        f"{instruction} Why?": ([5], False),
        f"{instruction} {generate_text('question 7', 9)}": ([107], False),
        generate_text("question 8", 9): ([108], False),
        shopping_template.format(17, 1017): ([517], False),
        shopping_template.format(77, 88): (list(range(500, 540)), True),
    }
    docs = documents(
        spark,
        [
            (i, f"{generate_text(i, 9)} {text} {generate_text(-i, 9)}")
            for i, text in enumerate(cases)
        ],
    )
    actual = sorted(find_contamination(docs, benchmark(spark, items)).collect())
    assert {
        text: (row.item_ids, row.reparameterised)
        for text, row in zip(cases, actual, strict=True)
    } == cases
    index = decontamination._BenchmarkIndex(
        benchmark(spark, items), ContaminationRules()
    )
    assert index.matches(documents(spark, [(1, instruction)])).isEmpty()


def reference_coverage(item, text, rules):
    """Return the item's coverage (0 if not leaked) by trying its verbatim and template forms at every text offset."""

    def to_template(words):
        return [
            "#number" if word.isdigit() else "#name" if word.istitle() else word
            for word in words
        ]

    item_tokens = item.lower().split()
    text_tokens = text.lower().split()
    best_coverage = 0
    window = min(rules.window, len(item_tokens))
    forms = [
        (item_tokens, text_tokens),
        *(
            (to_template(words), to_template(text.split()))
            for words in (item.split(), item_tokens)
        ),
    ]
    for item_form, text_form in forms:
        covered = set()
        for offset in range(-len(item_tokens), len(text_tokens)):
            starts = range(max(0, -offset), len(item_tokens) - window + 1)
            match_starts = (
                i
                for i in starts
                if item_form[i : i + window]
                == text_form[i + offset : i + offset + window]
            )
            positions = {i + step for i in match_starts for step in range(window)}
            slots = {
                (item_tokens[i], text_tokens[i + offset], item_form[i])
                for i in positions
                if item_form[i].startswith("#")
            }
            n_item_values, n_text_values = len({slot[0] for slot in slots}), len(
                {slot[slot[2] == "#name" :] for slot in slots}
            )
            if min(n_item_values, n_text_values) >= rules.min_consistency * len(slots):
                covered |= positions
        has_coverage = len(covered) / len(item_tokens) >= rules.min_coverage
        has_evidence = (
            sum(not item_form[i].startswith("#") for i in covered) >= rules.min_evidence
        )
        if (
            has_coverage or len(covered) >= rules.verbatim_tokens
            if item_form is item_tokens
            else has_coverage and has_evidence
        ):
            best_coverage = max(best_coverage, len(covered) / len(item_tokens))
    return best_coverage


def test_template_and_slot_matching_agrees_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_PROBES", 120)
    rng = random.Random(0)
    rules = ContaminationRules(window=5, verbatim_tokens=8)
    names = ["Ada", "Ben", "Cem"]

    def make_token(kind):
        if kind == "word":
            return "".join(rng.choices("bcdfghjk", k=6))
        return rng.choice(names) if kind == "name" else str(rng.randint(1, 4))

    def make_variant(item):
        substitutions = dict(
            zip(
                [*names, *"1234"],
                [*rng.sample(names, 3), *rng.choices("56789", k=4)],
                strict=True,
            )
        )
        words = (
            item.split()
            if rng.random() < 0.3
            else [substitutions.get(word, word) for word in item.split()]
        )
        for i in rng.sample(range(len(words)), rng.randint(0, 2)):
            words[i] = make_token(
                "name"
                if words[i] in names
                else "number" if words[i].isdigit() else "word"
            )
        return " ".join(
            [make_token("word"), *words[rng.choice([0, 0, 3]) :], make_token("name")]
        )

    items = [
        " ".join(
            map(make_token, rng.choices(["word", "name", "number"], [3, 1, 1], k=size))
        )
        for size in range(2, 22)
    ]
    texts = [make_variant(rng.choice(items)) for _ in range(300)]
    result_df = find_contamination(
        documents(spark, list(enumerate(texts))),
        benchmark(spark, list(enumerate(items))),
        rules,
    )
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    for row in (rows := result_df.collect()):
        coverages = [
            reference_coverage(item, texts[row.doc_id], rules) for item in items
        ]
        assert (row.item_ids, row.coverage) == (
            [i for i, coverage in enumerate(coverages) if coverage],
            max(coverages),
        )
    assert (
        min(Counter((row.contaminated, row.reparameterised) for row in rows).values())
        > 40
    )


def test_drop_contaminated_preserves_edge_case_rows(spark):
    rows = make_edge_case_rows()
    clean_df = drop_contaminated(
        documents(spark, [*rows, (7, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]),
        benchmark(spark),
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(rows)


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    (row,) = find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    ).collect()
    assert tuple(row) == (1, False, [], 0.0, False)


def test_benchmark_leaks_match_substring_search(spark, medium_dir):
    items = read(spark, medium_dir, "benchmark").collect()
    item_ids_by_doc = {
        row.doc_id: row.item_ids for row in benchmark_leaks(spark, medium_dir).collect()
    }
    for doc in read(spark, medium_dir).collect():
        assert item_ids_by_doc[doc.doc_id] == sorted(
            item.item_id for item in items if item.text in doc.text
        )
