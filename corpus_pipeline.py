"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the schema of ``documents``.
The data directory also contains ``labels`` and ``benchmark``, and ``TOKENIZER_DIR`` locates the tokenizers.
Every stage processes texts of any length without truncation, returns an empty table for empty input,
and ignores extra columns regardless of their names; the filter stages pass them through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.pieces import encode_pieces
from starloom.llm.quality import co_train, filter_by_quality
from starloom.llm.queries import PIECE_MODEL, read
from starloom.llm.repeats import remove_repeats
from starloom.llm.simhash import drop_simhash_duplicates
from starloom.llm.texts import SLICE_BYTES
from starloom.llm.token_files import ARROW_BATCH_BYTES_KEY
from starloom.llm.vocabulary import resolve_tokenizer_path
from starloom.runtime import ScratchTable, scratch_scope, with_settings


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null or blank texts and documents that the co-trained classifier flags as low quality or toxic.

    Duplicate rows get the same classification. Without usable labels, only texts with no words are dropped.
    """
    docs = _with_small_arrow_batches(docs)
    return filter_by_quality(docs, co_train(docs, read(spark, data_dir, "labels")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance of at most 3), keeping the smallest id in each group.

    Null ids sort last, and only one copy of a duplicate row is kept. Null and empty texts form one group.
    """
    return drop_simhash_duplicates(
        _with_small_arrow_batches(docs), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove long paragraphs and passages that occur in an earlier document, and drop documents left empty.

    Null ids sort last, and rows with the same id are not deduplicated against each other.
    Texts that were already null or empty are returned unchanged.
    """
    return remove_repeats(_with_small_arrow_batches(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop all copies of documents that contain a benchmark item. Null or empty texts never match."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, SentencePiece ``ids`` and the byte offsets ``starts`` and ``ends``.

    Returns one row per input row, with empty arrays for a null or empty text.
    """
    return encode_pieces(
        _with_small_arrow_batches(docs), resolve_tokenizer_path(PIECE_MODEL)
    )


def _with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    """Limit the Arrow batch size in bytes.

    The JVM and the Python workers retain the memory of their largest batches through all later stages.
    """
    return with_settings(docs, {ARROW_BATCH_BYTES_KEY: str(4 * SLICE_BYTES)})


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is kept as Parquet until the next is written."""
    docs = read(spark, sf_dir)
    scratch_table = ScratchTable(spark)
    for _, stage in STAGES:
        with scratch_scope():
            docs = scratch_table.write(stage(spark, docs, sf_dir))
    return docs
