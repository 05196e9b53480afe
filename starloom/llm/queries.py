"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    expr,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    try_add,
    try_element_at,
    try_multiply,
    when,
    zeroifnull,
    zip_with,
)

from starloom.llm.decontamination import find_contamination
from starloom.llm.digests import fingerprint_documents
from starloom.llm.language_model import score_texts
from starloom.llm.licenses import scan_licenses
from starloom.llm.negatives import mine_hard_negatives
from starloom.llm.pieces import encode_pieces
from starloom.llm.quality import co_train, score_quality
from starloom.llm.quantisation import quantise_vector
from starloom.llm.repeats import find_repeats
from starloom.llm.simhash import simhash_groups
from starloom.llm.token_counts import (
    chars_within_budget,
    count_prefix_tokens,
    tokens_in_prefix,
)
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.urls import ALLOW, BLOCK, classify_urls
from starloom.llm.vocabulary import resolve_tokenizer_path
from starloom.llm.whitening import fit_whitening
from starloom.runtime import resolve_output_folder, create_local_dataframe
from starloom.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
N_FOLDS, HELD_OUT_FOLD = 7, 2
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
CONTEXT_TOKENS = 4_096
WHITENING_SCALE = 64
WHITENING_ZERO_POINT = 1_000_000
N_COMPONENTS = 32
ANCHOR_SAMPLE_MODULUS = 100
HARD_NEGATIVES_SQL = (
    resources.files(__package__) / "sql" / "hard_negatives.sql"
).read_text(encoding="utf-8")


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory without transforming it."""
    return spark.read.parquet(table_path(data_dir, table))


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = resolve_output_folder(spark, output, "token_ids")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read(spark, data_dir), output_dir, tokenizer_path, END_OF_DOCUMENT
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning the token count, hashes of both results and the bytes covered."""
    encoded_df = encode_pieces(
        read(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
        decode=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("ends", lit(-1)) - get("starts", 0)).alias(
            "covered_bytes"
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a trigram model trained on six of the seven document folds."""
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    return score_texts(read(spark, data_dir), learn_from=fold != HELD_OUT_FOLD).select(
        "doc_id",
        (~col("in_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def url_verdicts(spark: SparkSession, data_dir: str, block_list: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES`` and ``block_list``, a path to text files with one URL per line."""
    return classify_pages(
        read(spark, data_dir, "pages"), spark.read.text(block_list).toDF("url")
    )


def classify_pages(pages: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Apply the :func:`url_verdicts` logic to DataFrames of pages (``page_id, url``) and blocked URLs (``url``)."""
    rules = create_local_dataframe(
        pages.sparkSession, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(pages, blocked_urls, rules)


def similarity_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex similarity digest, built from byte windows that are improbable in this corpus."""
    return fingerprint_documents(read(spark, data_dir)).select(
        "doc_id", lower(F.hex("digest")).alias("fingerprint")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the standard license notices in each document, with their spans and wording differences."""
    return scan_licenses(read(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages of 50 words or more, keeping the first occurrence."""
    return find_repeats(read(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination in each document, either verbatim or with changed numbers, names and units."""
    return find_contamination(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train on the labelled documents, then return each document's quality, toxicity and ``keep`` flag."""
    docs = read(spark, data_dir)
    return score_quality(docs, co_train(docs, read(spark, data_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its group within Hamming distance 3."""
    groups = simhash_groups(read(spark, data_dir), shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's byte and token counts, whether it exceeds the context window, and how many characters fit."""
    counts_df = count_prefix_tokens(
        read(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    prefix_tokens = col("prefix_tokens")
    over_limit = tokens_in_prefix(prefix_tokens) > CONTEXT_TOKENS
    chars_within_limit = when(
        over_limit, chars_within_budget(prefix_tokens, lit(CONTEXT_TOKENS))
    ).otherwise(size(prefix_tokens) - 1)
    output_cols = {
        "n_tokens": tokens_in_prefix(prefix_tokens),
        "over_limit": over_limit,
        "chars_within_limit": chars_within_limit,
    }
    return counts_df.withColumns(output_cols).drop("prefix_tokens")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whitened coordinates, one row per valid quantised embedding and leading principal component.

    ``deviation`` is the vector's squared distance from the mean times ``n`` squared, which is an
    integer; it is null on 64-bit overflow. ``explained`` is the component's explained variance ratio.
    """
    quantised = quantise_vector(
        "embedding", WHITENING_SCALE, WHITENING_ZERO_POINT
    ).alias("x")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", quantised)
    model = fit_whitening(vectors, N_COMPONENTS, column="x")
    n = lit(model.n).cast("long")
    scaled_diffs = zip_with(
        "x",
        lit(model.sums).cast("array<long>"),
        lambda x, total: try_multiply(n, x) - total,
    )
    deviation = aggregate(
        scaled_diffs,
        expr("0L"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    coordinates = posexplode(model.whitened(col("x"))).alias("place", "whitened")
    return (
        vectors.withColumn("deviation", deviation)
        .select("vec_id", "deviation", coordinates)
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(lit(model.explained), "place").alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training triples for every hundredth embedding: five positives, each with ten hard negatives."""
    return build_training_triples(read(spark, data_dir, "embeddings"))


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """Apply the :func:`hard_negatives` logic to any DataFrame of ``vec_id, embedding, label``."""
    return mine_hard_negatives(
        embeddings, is_anchor=col("vec_id") % ANCHOR_SAMPLE_MODULUS == 0
    )
