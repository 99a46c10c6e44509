"""Two interpolated Kneser-Ney bigram models, one per class, as DataFrames (Chen and Goodman, 1999).

Each class discounts its own bigram counts and backs off to its own continuation counts, which in turn
back off to continuation counts shared by both classes:

    P(word | previous) = max(count - D, 0) / total + D * distinct successors / total * P_class(word)
    P_class(word) = max(contexts - D, 0) / bigram types + D * word types / bigram types * P_shared(word)

A bigram seen in only one class therefore has nonzero probability in the other. Out-of-vocabulary (OOV)
words are counted under a single token. Given that token, any particular OOV word is equally likely in
both classes, so that term cancels in the likelihood ratio.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    log,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.llm.frames import stage
from tillhouse.operators.joins import lookup
from tillhouse.operators.literals import literal_rows

CLASSES = (0, 1)
# Special tokens for text boundaries and OOV words. Neither can collide with a real word.
EDGE, POOLED = "", "*"
# Vocabularies above this size use a shuffle join, with frequent words salted.
BROADCAST_BYTES = 64 << 20

_WORD = r"[\p{L}\p{M}\p{N}]+"
_ENTRY_BYTES = 48
_BIGRAM_COLUMNS = ("previous", "word")


def split_words(texts_df: DataFrame, *keys: str) -> DataFrame:
    """Tokenize ``text`` into a lowercase ``words`` array, keeping the key columns."""
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD), 0)
    return texts_df.select(*keys, words.alias("words"))


def bigram_arrays(words: Column) -> tuple[Column, Column]:
    """Return a text's bigrams as parallel ``previous`` and ``word`` arrays, padded with boundary tokens."""
    boundary = array(lit(EDGE))
    return concat(boundary, words).alias("previous"), concat(words, boundary).alias(
        "word"
    )


def explode_bigrams(texts_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per bigram in ``text``, with the keys, its position ``pos``, ``previous`` and ``word``."""
    # Avoiding a lambda keeps everything from tokenization to the next aggregate in whole-stage codegen.
    bigrams = posexplode_outer(arrays_zip(*bigram_arrays(col("words"))))
    return (
        split_words(texts_df, *keys)
        .select(*keys, bigrams)
        .select(*keys, "pos", "col.*")
    )


@dataclass(frozen=True)
class Vocabulary:
    """A materialized table of the distinct words that are counted individually rather than as OOV."""

    words: DataFrame
    size_bytes: int

    @classmethod
    def store(cls, words_df: DataFrame) -> "Vocabulary":
        vocab_df = stage(
            words_df.union(
                literal_rows(words_df.sparkSession, [(EDGE,)], "word string")
            ).distinct()
        )
        return cls(
            vocab_df,
            vocab_df.agg(F.sum(octet_length("word") + _ENTRY_BYTES)).first()[0],
        )

    def count_pairs(self, texts_df: DataFrame, *keys: str) -> DataFrame:
        """Count the bigrams in ``text`` per key as ``uses``, mapping unknown words to the OOV token."""
        bigrams_df = explode_bigrams(
            texts_df.select(*keys, F.hash("text").alias("spread"), "text"),
            *keys,
            "spread",
        )
        lookup_tables = {
            name: self.words.selectExpr(f"word AS {name}", f"word AS {name}_entry")
            for name in _BIGRAM_COLUMNS
        }
        if self.size_bytes <= BROADCAST_BYTES:
            for name, lookup_df in lookup_tables.items():
                bigrams_df = bigrams_df.join(broadcast(lookup_df), name, "left")
        else:
            bigrams_df = lookup(bigrams_df, lookup_tables, spread_by=("spread", "pos"))
        token_columns = [
            coalesce(f"{name}_entry", lit(POOLED)).alias(name)
            for name in _BIGRAM_COLUMNS
        ]
        return bigrams_df.groupBy(*keys, *token_columns).agg(count("*").alias("uses"))


@dataclass(frozen=True)
class ClassModels:
    """Both language models, as materialized tables with one column per class.

    ``pairs`` holds the discounted probability of each observed bigram, ``contexts`` the backoff
    weight of each preceding token, and ``backoff`` the lower-order probability of each token.
    """

    vocabulary: Vocabulary
    pairs: DataFrame
    contexts: DataFrame
    backoff: DataFrame

    @classmethod
    def fit(
        cls, texts_df: DataFrame, vocabulary: Vocabulary, discount: float
    ) -> "ClassModels":
        """Fit both models on all rows of ``text`` and ``label``. A class with no texts uses only the shared counts."""
        # End of text is not modelled: length is not evidence of class, and would dominate the mean for short texts.
        observed_df = vocabulary.count_pairs(texts_df, "label").filter(
            col("word") != EDGE
        )
        # The OOV token needs a nonzero probability even if it never occurs in the training data.
        oov_df = literal_rows(
            texts_df.sparkSession, [(0, EDGE, POOLED, 0)], observed_df.schema
        )
        class_counts = _per_class(
            "uses",
            lambda label: F.sum(when(col("label") == label, col("uses")).otherwise(0)),
        )
        counts_df = stage(
            observed_df.union(oov_df).groupBy(*_BIGRAM_COLUMNS).agg(*class_counts)
        )

        def count_types(label: int) -> Column:
            return count_if(col(f"uses_{label}") > 0)

        def discounted_prob(count_column: str, total: Column) -> Column:
            return zeroifnull(
                try_divide(greatest(col(count_column) - discount, lit(0.0)), total)
            )

        def backoff_weight(num_types: Column, total: Column) -> Column:
            return coalesce(try_divide(discount * num_types, total), lit(1.0))

        contexts_df = counts_df.groupBy("previous").agg(
            *_per_class("total", lambda label: F.sum(f"uses_{label}")),
            *_per_class(
                "weight",
                lambda label: backoff_weight(
                    count_types(label), F.sum(f"uses_{label}")
                ),
            ),
        )
        contexts_df = stage(contexts_df)
        bigrams_df = lookup(
            counts_df, {"previous": contexts_df}, spread_by="word"
        ).select(
            *_BIGRAM_COLUMNS,
            *_per_class(
                "own",
                lambda label: discounted_prob(f"uses_{label}", col(f"total_{label}")),
            ),
        )

        # Lower orders use continuation counts: the number of distinct tokens that precede each token.
        unigrams_df = counts_df.groupBy("word").agg(
            count("*").alias("shared"), *_per_class("uses", count_types)
        )
        totals = unigrams_df.agg(
            F.sum("shared").alias("shared"),
            *_per_class("total", lambda label: F.sum(f"uses_{label}")),
            *_per_class(
                "weight",
                lambda label: backoff_weight(
                    count_types(label), F.sum(f"uses_{label}")
                ),
            ),
        ).first()

        def backoff_prob(label: int) -> Column:
            shared_term = totals[f"weight_{label}"] * col("shared") / totals["shared"]
            return (
                discounted_prob(f"uses_{label}", lit(totals[f"total_{label}"]))
                + shared_term
            )

        return cls(
            vocabulary,
            stage(bigrams_df),
            contexts_df,
            stage(unigrams_df.select("word", *_per_class("lower", backoff_prob))),
        )

    def log_likelihoods(self, texts_df: DataFrame, *keys: str) -> DataFrame:
        """Return each key's ``texts`` and ``words`` counts and its mean log-likelihood per word under each model.

        The means are in ``mean_0`` and ``mean_1``, and are 0 for keys with no words.
        """
        lookup_tables = {
            _BIGRAM_COLUMNS: self.pairs,
            "previous": self.contexts,
            "word": self.backoff,
        }
        bigrams_df = lookup(
            stage(self.vocabulary.count_pairs(texts_df, *keys)),
            lookup_tables,
            spread_by=keys,
        )
        num_texts = F.sum(when(col("word") == EDGE, col("uses")))
        num_words = F.sum("uses") - num_texts

        def mean_log_prob(label: int) -> Column:
            # An unseen context gives all its probability mass to the backoff distribution.
            weight = coalesce(f"weight_{label}", lit(1.0))
            probability = zeroifnull(f"own_{label}") + weight * col(f"lower_{label}")
            return zeroifnull(
                try_divide(F.sum(col("uses") * log(probability)), num_words)
            )

        return bigrams_df.groupBy(*keys).agg(
            num_texts.alias("texts"),
            num_words.alias("words"),
            *_per_class("mean", mean_log_prob),
        )


def _per_class(name: str, value: Callable[[int], Column]) -> list[Column]:
    return [value(label).alias(f"{name}_{label}") for label in CLASSES]
