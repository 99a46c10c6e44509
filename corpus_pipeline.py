"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. Its output is written as Parquet to the cluster's shared
directory and read back as the next stage's input. All but the last return the ``documents`` columns
and drop any others. The first stage filters out null, empty and short texts. The two deduplication
stages treat rows with the same id as one document and pass rows with a null id through unchanged.
Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size, when

from tillhouse.llm import line_dedup, minhash, packing, quality, secret_scan
from tillhouse.llm.frames import stage
from tillhouse.llm.queries import WORD_TOKENIZER, read_table, tokenizer_file

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
NEAR_DEDUP_OPTIONS = {"shingle_words": 5, "similarity": 0.8}


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or by a model trained on the labelled documents in ``data_dir``."""
    model = quality.train_quality_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return _select_document_columns(
        quality.score_quality(_select_document_columns(docs), model).filter("kept")
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate identical and near-identical lines, keeping the first, and drop documents that become too short."""
    deduped_df = line_dedup.remove_repeated_lines(_select_document_columns(docs))
    has_min_words = col("text").rlike(
        rf"\A(?:\s*+\S++){{{quality.QualityThresholds().min_words}}}"
    )
    is_short_after_dedup = (size("removed_lines") > 0) & ~coalesce(
        has_min_words, lit(False)
    )
    return _replace_text(deduped_df.filter(~is_short_after_dedup), col("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (80% similarity on five-word shingles).

    Line deduplication removes the lines a near-duplicate shares with its original, so the two may no
    longer match. Documents derived from those in ``data_dir`` by removing lines therefore also
    inherit the groups computed on the original text.
    """
    original_df = read_table(spark, data_dir, "documents")
    groups_df = minhash.near_duplicate_groups(original_df, **NEAR_DEDUP_OPTIONS).select(
        "doc_id", "component_id"
    )
    groups_df = stage(
        groups_df.join(
            line_dedup.find_line_subset_ids(docs, original_df), "doc_id", "left_semi"
        )
    )
    canonical_ids_df = groups_df.groupBy("component_id").agg(
        F.min("doc_id").alias("doc_id")
    )
    duplicate_ids_df = stage(
        groups_df.join(canonical_ids_df, "doc_id", "left_anti").select("doc_id")
    )
    return minhash.drop_near_duplicates(
        _select_document_columns(docs), **NEAR_DEDUP_OPTIONS
    ).join(duplicate_ids_df, "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No documents are dropped, and null text stays null."""
    redacted_df = secret_scan.redact_secrets(_select_document_columns(docs))
    return _replace_text(redacted_df, when(col("text").isNotNull(), col("redacted")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return document chunks with their token ids, packed into 2048-token sequences."""
    packed_df = packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the materialized final output."""
    docs = read_table(spark, data_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, data_dir))
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*(name for name in DOCUMENT_COLUMNS if name in df.columns))


def _replace_text(df: DataFrame, text: Column) -> DataFrame:
    return _select_document_columns(
        df.withColumns({"text": text, "n_chars": length(text).cast("long")})
    )
