"""Detect benchmark contamination in documents, including items with changed numbers, names or units.

Texts are converted to templates, whose token windows are hash-joined with those of the benchmark.
Windows that align an item to the same document offset are evaluated together: the item's slot values
must have been substituted consistently. Only built-in Spark functions are used.

The search is for *targets*: the distinct token sequences of the items and their distinct templates,
in original and lower case. Windows shared by many targets, such as an instruction, carry no signal
and are excluded from the join, so each document window matches only a few targets. A target with less
than a window of item-specific tokens is looked up by its first window or one token and compared in full.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from starloom.llm.templates import NAME, is_slot, is_informative, with_template
from starloom.llm.texts import document_key, unique_column_name, sanitized_text
from starloom.runtime import broadcast_if_small, keeps_only_result, materialize

MAX_BROADCAST_PROBES = 5_000_000


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for matching a benchmark item to a document. Case and punctuation are ignored.

    Item-specific tokens are those outside any window of ``window`` tokens that occurs more than
    ``max_sharing`` times in the benchmark. An item matches if ``verbatim_tokens`` of them, or a fraction
    ``min_coverage``, appear verbatim. It also matches if its template covers that fraction, including
    ``min_evidence`` tokens that are neither slots nor function words. A template match counts only if a
    fraction ``min_consistency`` of the substitutions is consistent: equal values stay equal, and different
    names stay different. An item with less than a window of item-specific tokens must match in full,
    however short it is.
    """

    window: int = 8
    verbatim_tokens: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.85
    min_evidence: int = 4
    max_sharing: int = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id, contaminated, item_ids, coverage, reparameterised`` for each document.

    ``benchmark`` has columns ``item_id, text``; null texts match nothing, and null ids are omitted.
    ``coverage`` is the highest coverage of any matched item. ``reparameterised`` is true if an item
    matched with changed slot values, in which case all items with that template are listed. Clean
    documents have empty ``item_ids`` and coverage 0.
    """
    joined = docs.select(document_key().alias("document")).join(
        _match_benchmark_items(docs, benchmark, rules), "document", "left"
    )
    return joined.select(
        "document.doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("coverage").alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag."""
    join_key = unique_column_name(docs, "document")
    contaminated_keys = broadcast_if_small(
        _match_benchmark_items(docs, benchmark, rules).select(
            col("document").alias(join_key)
        )
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


@keeps_only_result
def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return ``document, item_ids, coverage, reparameterised`` for each contaminated document."""
    index = _BenchmarkIndex(benchmark, rules)
    candidates = _occurrences(index.matches(docs)).join(index.targets, "target")
    candidates = candidates.filter(
        _meets_match_threshold(col("occurrences"), rules)
    ).join(index.variants, "target")
    consistent_occurrences = F.filter(
        "occurrences",
        lambda occurrence: col("verbatim")
        | _has_consistent_slots(occurrence["slots"], rules),
    )
    candidates = candidates.withColumn("occurrences", consistent_occurrences).filter(
        _meets_match_threshold(col("occurrences"), rules)
    )

    is_verbatim = col("verbatim")
    coverage = _count_covered(col("occurrences"), "own") / size("own")
    is_reparameterised = F.max(coverage) > F.max(
        when(is_verbatim, coverage).otherwise(0)
    )
    item_ids = when(is_reparameterised, _collect_union(col("item_ids"))).otherwise(
        _collect_union(when(is_verbatim, col("item_ids")))
    )
    family_matches = candidates.groupBy("document", "family").agg(
        item_ids.alias("item_ids"),
        F.max(coverage).alias("coverage"),
        is_reparameterised.alias("changed"),
    )
    return family_matches.groupBy("document").agg(
        sort_array(_collect_union(col("item_ids"))).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("changed").alias("reparameterised"),
    )


class _BenchmarkIndex:
    """Materialized lookup tables for a benchmark.

    ``targets`` holds each target's item-specific (``own``) and informative (``telling``) token positions.
    ``variants`` groups its items by the ``pattern`` in which their slot values repeat. A *probe* gives
    the document span to hash wherever its ``key`` occurs, and a *piece* maps that hash to a target and
    a position within it.
    """

    def __init__(self, benchmark: DataFrame, rules: ContaminationRules) -> None:
        self._window = window = rules.window
        items = _build_item_forms(benchmark)
        forms = items.drop("item_id", "family").dropDuplicates(["target", "template"])
        windows = _flag_common_windows(forms, rules)
        common_positions = when(
            col("common"), sequence("place", col("place") + window - 1)
        )
        common_by_target = windows.groupBy("target").agg(
            _collect_union(common_positions).alias("common")
        )
        all_positions = sequence(lit(0), size("words") - 1)
        specific_positions = array_except(all_positions, coalesce("common", array()))
        forms = forms.join(common_by_target, "target", "left").withColumn(
            "whole", size(specific_positions) < window
        )
        forms = forms.withColumn(
            "own", when(col("whole"), all_positions).otherwise(specific_positions)
        )
        forms = forms.withColumn(
            "telling",
            F.filter("own", lambda position: is_informative(get("words", position))),
        )
        forms = materialize(
            forms.filter(col("verbatim") | (size("telling") >= rules.min_evidence))
        )

        window_pieces = windows.filter("NOT common").join(
            forms.filter("NOT whole"), "target", "left_semi"
        )
        window_pieces = window_pieces.selectExpr(
            "key", "0 AS offset", f"{window} AS span", "piece", "target", "place"
        )
        pieces = materialize(
            window_pieces.union(_index_whole_targets(forms.filter("whole"), window))
        )
        self._probes = materialize(pieces.select("key", "offset", "span").distinct())
        self._pieces = materialize(
            pieces.selectExpr("piece", "target", "place AS item_place").distinct()
        )
        self.targets = forms.select(
            "target", "verbatim", "own", "telling"
        ).dropDuplicates(["target"])
        slot_pattern = zip_with(
            "tokens",
            "words",
            lambda token, word: when(is_slot(word), array_position("tokens", token)),
        )
        variants = items.groupBy("target", "family", slot_pattern.alias("pattern"))
        self.variants = variants.agg(collect_set("item_id").alias("item_ids"))

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return the document spans that match a piece, with their tokens (``values``) and template (``kinds``).

        Probes are always broadcast to avoid shuffling a document's tokens once per position.
        If there are too many to broadcast at once, the corpus is scanned once per batch of probes.
        """
        n_probes, min_span = self._probes.agg(count("*"), F.min("span")).first()
        texts = with_template(
            docs.select(document_key().alias("document"), sanitized_text())
        )
        exploded = texts.withColumn(
            "place", explode(sequence(lit(0), size("tokens") - 1))
        )
        position = col("place")
        join_key = xxhash64(
            *(get("template", position + i) for i in range(self._window))
        )
        if n_probes and min_span < self._window:
            join_key = explode(array(join_key, xxhash64(get("tokens", position))))
        n_batches = max(1, ceil(n_probes / MAX_BROADCAST_PROBES))
        pieces = broadcast_if_small(self._pieces)

        def match_probe_batch(batch_index: int) -> DataFrame:
            probes = broadcast(
                self._probes.filter(pmod("key", lit(n_batches)) == batch_index)
            )
            hits = (
                exploded.withColumn("key", join_key)
                .join(probes, "key")
                .filter("place >= offset")
            )
            spans = hits.selectExpr(
                "document",
                "place - offset AS start",
                "slice(tokens, place - offset + 1, span) AS values",
                "slice(template, place - offset + 1, span) AS kinds",
            )
            hashes = array(xxhash64(lit(True), "values"), xxhash64(lit(False), "kinds"))
            return spans.withColumn("piece", explode(hashes)).join(pieces, "piece")

        return (
            match_probe_batch(0)
            if n_batches == 1
            else reduce(
                DataFrame.union,
                (materialize(match_probe_batch(i)) for i in range(n_batches)),
            )
        )


def _build_item_forms(benchmark: DataFrame) -> DataFrame:
    """Expand each item into four rows, with its tokens or template as ``words``, in original or lower case.

    Items share a ``family`` if their original-case text has the same template.
    """
    texts = benchmark.select(col("item_id").cast("long"), sanitized_text()).withColumn(
        "written", col("text")
    )
    case_variants = posexplode(array("written", lower("written"))).alias(
        "lowered", "text"
    )
    forms = with_template(
        with_template(texts).select(
            "item_id", xxhash64("template").alias("family"), case_variants
        )
    )
    forms = forms.withColumn("verbatim", explode(lit([True, False]))).withColumns(
        {
            "words": expr("if(verbatim, tokens, template)"),
            "form": expr("if(verbatim, -1, lowered)"),
        }
    )
    return materialize(
        forms.filter("words[0] != ''").withColumn("target", xxhash64("form", "words"))
    )


def _flag_common_windows(forms: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return ``target, place, key, piece`` per window, flagging those ``common`` among targets of the same form."""
    last_start = size("words") - rules.window
    windows = forms.withColumn(
        "place", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    ).selectExpr(
        "form",
        "target",
        "place",
        f"xxhash64(slice(template, place + 1, {rules.window})) AS key",
        f"xxhash64(verbatim, slice(words, place + 1, {rules.window})) AS piece",
    )
    windows = materialize(windows)
    is_common = (count_distinct("target", "place") > rules.max_sharing).alias("common")
    return windows.join(
        materialize(windows.groupBy("form", "piece").agg(is_common)), ["form", "piece"]
    )


def _index_whole_targets(forms: DataFrame, window: int) -> DataFrame:
    """Return ``key, offset, span, piece, target, place`` for targets that must match in full.

    A target shorter than a window is keyed by its longest word.
    """
    is_short = size("words") < window
    word_lengths = transform(
        "words", lambda word: when(is_slot(word), 0).otherwise(length(word))
    )
    offset = (
        when(is_short, array_position(word_lengths, array_max(word_lengths)) - 1)
        .otherwise(0)
        .cast("int")
    )
    join_key = when(is_short, xxhash64(get("tokens", offset))).otherwise(
        xxhash64(F.slice("template", 1, window))
    )
    return forms.select(
        join_key, offset, size("words"), xxhash64("verbatim", "words"), "target", lit(0)
    )


def _occurrences(matches: DataFrame) -> DataFrame:
    """Collect the ``covered`` positions and ``slots`` of each alignment, per document and target."""
    matches = matches.withColumn(
        "places", sequence("item_place", col("item_place") + size("values") - 1)
    )
    slots = F.filter(
        arrays_zip("places", "kinds", "values"), lambda slot: is_slot(slot["kinds"])
    )
    alignments = matches.groupBy("document", "target", col("start") - col("item_place"))
    alignments = alignments.agg(
        _collect_union(col("places")).alias("covered"),
        _collect_union(slots).alias("slots"),
    )
    return alignments.groupBy("document", "target").agg(
        collect_set(struct("covered", "slots")).alias("occurrences")
    )


def _meets_match_threshold(occurrences: Column, rules: ContaminationRules) -> Column:
    n_covered = _count_covered(occurrences, "own")
    has_min_coverage = n_covered / size("own") >= rules.min_coverage
    has_min_evidence = _count_covered(occurrences, "telling") >= rules.min_evidence
    return when(
        col("verbatim"), has_min_coverage | (n_covered >= rules.verbatim_tokens)
    ).otherwise(has_min_coverage & has_min_evidence)


def _count_covered(occurrences: Column, positions_col: str) -> Column:
    return size(array_intersect(flatten(occurrences["covered"]), col(positions_col)))


def _has_consistent_slots(slots: Column, rules: ContaminationRules) -> Column:
    """Check that slot substitutions are nearly one-to-one, by comparing distinct pairs to distinct old and new values."""

    def to_substitution(slot: Column) -> Column:
        old = get("pattern", slot["places"])
        new = struct(slot["values"], when(slot["kinds"] != NAME, old))
        return struct(old.alias("old"), new.alias("new"))

    substitutions = array_distinct(transform(slots, to_substitution))
    n_old, n_new = (
        size(array_distinct(substitutions[field])) for field in ("old", "new")
    )
    return least(n_old, n_new) >= rules.min_consistency * size(substitutions)


def _collect_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
