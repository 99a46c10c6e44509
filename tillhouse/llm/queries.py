"""Ready-to-run corpus jobs. Each applies one operator to a full table in a data directory."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm import (
    alignment,
    embeddings,
    licenses,
    line_dedup,
    minhash,
    packing,
    pieces,
    quality,
    repeats,
    secret_scan,
    site_style,
    toxicity,
)
from tillhouse.llm.license_rules import BASE_RULES
from tillhouse.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern, a digest of those full-match spans, and all findings."""
    scanned = secret_scan.find_secrets(
        _read_texts(spark, data_dir), secret_scan.SecretScanner(whole_matches=True)
    )
    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    packed = packing.pack_documents(
        _read_texts(spark, data_dir), tokenizer_file(WORD_TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes the rules and the trained model."""
    docs = _read_texts(spark, data_dir)
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicates and near-duplicates of earlier lines removed.

    Two edits are allowed if both lines have at least 32 characters, and one if both have at least 16.
    Shorter lines must match exactly.
    """
    cleaned = line_dedup.remove_repeated_lines(_read_texts(spark, data_dir))
    return cleaned.withColumn("n_removed", size("removed_lines").cast("long"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = site_style.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a 0.85 similarity threshold."""
    return minhash.near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, similarity=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return repeats.remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for the three main license families, and all detected licenses."""
    scanned = licenses.scan_licenses(_read_texts(spark, data_dir))
    base_matches = F.filter("matches", lambda match: match["rule"] < len(BASE_RULES))

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], col("licenses")["label"])).alias(
            "labels"
        ),
        "score",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of neighbors with cosine similarity of at least 0.9, and its group."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded = pieces.encode_pieces(
        _read_texts(spark, data_dir), tokenizer_file(PIECE_MODEL), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A quarter of the labels is held out for evaluation."""
    docs = _read_texts(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how common those alignments are."""
    tokenizer_paths = tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL)
    aligned = alignment.align_tokenizers(
        _read_texts(spark, data_dir),
        *tokenizer_paths,
        lambda text: hashlib.sha256(text).hexdigest(),
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
