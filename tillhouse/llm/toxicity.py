"""Score toxicity by comparing a text's likelihood under toxic and non-toxic language models.

Most words are too rare to discriminate between the classes, and counting them separately would add
enough noise to mask the few that do, so their counts are pooled. An n-gram is counted separately only
if a likelihood-ratio test over all labelled documents shows that its frequency differs by class.
All counting and scoring uses Spark's built-in functions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    explode_outer,
    expr,
    lit,
    log,
    sequence,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillhouse.llm.frames import deduplicate_by_signatures, quoted, stage
from tillhouse.llm.kneser_ney import (
    CLASSES,
    EDGE,
    ClassModels,
    Vocabulary,
    bigram_arrays,
    split_words,
    explode_bigrams,
)
from tillhouse.llm.logistic import fit_platt_scaling
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.sieve import apply_bloom_filter

# Labelled texts that match on every hash in any one MinHash band are treated as near-duplicates.
COPY_BANDS, BAND_HASHES = 6, 4

_COUNT_COLUMNS = [f"in_{label}" for label in CLASSES]


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and a linear calibration from their per-word log-likelihood ratio to log odds."""

    classes: ClassModels
    slope: float
    shift: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    min_evidence: float = 14.0,
    discount: float = 0.75,
    calibration_rows: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on all labelled documents, materializing word count tables that grow with the labelled set.

    Label 1 is toxic and 0 is non-toxic. Rows with any other label, a null id or no words are dropped.
    A document with both labels is toxic, and near-duplicates with the same label count once. A word is
    counted separately if its G statistic reaches ``min_evidence``, as are both words of a bigram that
    reaches twice that; 0 selects every word. Only the two calibration parameters are fitted on a sample,
    of at most ``calibration_rows`` documents. Unless both labels occur, no word affects the score.
    """
    if not 0 < discount < 1:
        raise ValueError("the discount must be between 0 and 1")
    doc_labels = labels.select(
        quoted(id_column).cast("long").alias("id"),
        quoted(label_column).cast("int").alias("label"),
    )
    doc_labels = stage(
        doc_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = _fingerprint_texts(docs, id_column, text_column)
    train_labels = stage(
        _drop_near_duplicates(apply_bloom_filter(texts, doc_labels, "id"), doc_labels)
    )
    train_docs = stage(
        keep_first(
            apply_bloom_filter(texts, train_labels, "id"), ["id"], "fingerprint"
        ).join(train_labels, "id")
    )

    class_models = ClassModels.fit(
        train_docs,
        Vocabulary.store(_select_discriminative_words(train_docs, min_evidence)),
        discount,
    )
    scored = (
        class_models.log_likelihoods(train_docs, "id", "label")
        .orderBy(xxhash64("id"), "id")
        .limit(calibration_rows)
    )
    sample = scored.select(col("mean_1") - col("mean_0"), col("label") == 1).toArrow()
    return ToxicityModel(
        class_models,
        *_fit_calibration(*(column.to_numpy() for column in sample.columns)),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``score`` (0 to 1), ``predicted`` (1 if score >= threshold), ``n_words`` and ``log_ratio``.

    ``log_ratio`` is the toxic minus the non-toxic log-likelihood, averaged over all words of the text
    without truncation. Texts with no words, including null and empty ones, score 0. Scores depend only
    on the text, and ids are passed through, so they may be null or duplicated.
    """
    scored = model.classes.log_likelihoods(
        _fingerprint_texts(docs, id_column, text_column), "id", "fingerprint"
    )
    log_ratio = col("mean_1") - col("mean_0")
    score = when(
        col("words") > 0, 1 / (1 + exp(-(model.slope * log_ratio + model.shift)))
    ).otherwise(0.0)
    return scored.withColumn("copy", explode(sequence(lit(1), "texts"))).select(
        col("id").alias(id_column),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
        expr("words div texts").alias("n_words"),
        log_ratio.alias("log_ratio"),
    )


def _fingerprint_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(
        quoted(id_column).cast("long").alias("id"), quoted(text_column).alias("text")
    )
    return texts.withColumn("fingerprint", xxhash64("text"))


def _drop_near_duplicates(texts: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Keep labels for about one text per near-duplicate group, so that incidental words don't appear significant."""
    bigrams = explode_bigrams(texts, "id").filter(col("word") != EDGE)
    minhashes = [
        F.min(xxhash64("pair", lit(seed))) for seed in range(COPY_BANDS * BAND_HASHES)
    ]
    bands = array(
        *(xxhash64(*minhashes[band::COPY_BANDS]) for band in range(COPY_BANDS))
    )
    doc_bands = (
        bigrams.withColumn("pair", xxhash64("previous", "word"))
        .groupBy("id")
        .agg(bands.alias("bands"))
    )
    signatures = doc_bands.join(doc_labels, "id").withColumn(
        "marks", transform("bands", lambda band: xxhash64("label", band))
    )
    return doc_labels.join(
        deduplicate_by_signatures(signatures, "id", "marks"), "id", "left_semi"
    )


def _select_discriminative_words(
    labelled_docs: DataFrame, min_evidence: float
) -> DataFrame:
    """Return words that pass the G-test, plus both words of each passing bigram where neither passes alone."""
    tokenized = split_words(labelled_docs, "label")
    word_counts = stage(_count_documents_per_class(tokenized, col("words")))
    totals = word_counts.agg(
        *(zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS)
    ).first()
    g_statistic = _g_statistic([total / max(sum(totals), 1) for total in totals])
    words = stage(
        word_counts.filter(g_statistic >= min_evidence).selectExpr("expression AS word")
    )

    bigram_strings = zip_with(
        *bigram_arrays(col("words")),
        lambda previous, word: concat_ws(" ", previous, word),
    )
    bigrams = _count_documents_per_class(tokenized, bigram_strings).filter(
        g_statistic >= 2 * min_evidence
    )
    bigrams = bigrams.select(split("expression", " ").alias("sides"))
    for position in (0, 1):
        bigrams = bigrams.join(
            words, col("sides")[position] == col("word"), "left_anti"
        )
    return words.union(bigrams.select(explode("sides")))


def _count_documents_per_class(labelled_docs: DataFrame, ngrams: Column) -> DataFrame:
    doc_ngrams = labelled_docs.select(
        "label", explode_outer(array_distinct(ngrams)).alias("expression")
    )
    counts = [
        count_if(col("label") == label).alias(name)
        for label, name in zip(CLASSES, _COUNT_COLUMNS)
    ]
    return doc_ngrams.groupBy("expression").agg(*counts)


def _g_statistic(class_proportions: list[float]) -> Column:
    """Return the G statistic of an n-gram's counts against the expected class proportions."""

    def compute_term(name: str, proportion: float) -> Column:
        expected = sum(map(col, _COUNT_COLUMNS)) * proportion
        return when(col(name) > 0, col(name) * log(col(name) / expected)).otherwise(0.0)

    return F.abs(2 * sum(map(compute_term, _COUNT_COLUMNS, class_proportions)))


def _fit_calibration(
    log_ratios: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    num_toxic = np.count_nonzero(is_toxic)
    num_non_toxic = np.count_nonzero(~is_toxic)
    if not num_toxic or not num_non_toxic or not log_ratios.std():
        return 0.0, float(np.log((num_toxic + 0.5) / (num_non_toxic + 1.5)))
    slope, intercept = fit_platt_scaling(log_ratios / log_ratios.std(), is_toxic)
    return slope / float(log_ratios.std()), intercept
