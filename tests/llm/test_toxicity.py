"""Test toxicity scores against pure-Python Kneser-Ney reference models and held-out labels.

The insults are made up for the tests.
"""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    replace_random_words,
)
from tillhouse.llm import kneser_ney, queries
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tillhouse.operators.literals import literal_rows

INSULTS = ["zorgwit", "blurfhead", "snarfling"]


def make_labels_df(spark, labels):
    return literal_rows(spark, enumerate(labels), "doc_id long, toxic int")


def insert_phrases(text: str, phrases: list[str], seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def corpus(count: int) -> tuple[list[str], list[int]]:
    labels = [int(doc_id % 5 == 0) for doc_id in range(count)]
    insults = [
        random.Random(doc_id).choices(INSULTS, k=3 * label)
        for doc_id, label in enumerate(labels)
    ]
    return [
        insert_phrases(generate_text(doc_id, 30 + doc_id % 70), insults[doc_id], doc_id)
        for doc_id in range(count)
    ], labels


class ReferenceModels:
    """Reference implementation of the toxic and non-toxic Kneser-Ney bigram models."""

    def __init__(
        self,
        texts: list[str],
        labels: list[int],
        vocabulary: set[str],
        discount: float = 0.75,
    ):
        self.vocabulary = vocabulary
        self.discount = discount
        self.counts = [Counter(), Counter()]
        for text, label in zip(texts, labels):
            self.counts[label].update(self.pairs(text))
        self.shared = Counter(
            word for _, word in {("", "*"), *self.counts[0], *self.counts[1]}
        )

    def pairs(self, text: str) -> list[tuple[str, str]]:
        return list(
            pairwise(
                [
                    "",
                    *(
                        word if word in self.vocabulary else "*"
                        for word in text.split()
                    ),
                ]
            )
        )

    def interpolated(self, counts: Counter, word: str, backoff: float) -> float:
        if not counts:
            return backoff
        return (
            max(counts[word] - self.discount, 0) + self.discount * len(counts) * backoff
        ) / counts.total()

    def probability(self, label: int, context: str, word: str) -> float:
        continuation_counts = Counter(next_word for _, next_word in self.counts[label])
        unigram_prob = self.interpolated(
            continuation_counts, word, self.shared[word] / self.shared.total()
        )
        next_word_counts = Counter(
            {
                second: count
                for (first, second), count in self.counts[label].items()
                if first == context
            }
        )
        return self.interpolated(next_word_counts, word, unigram_prob)

    def log_ratio(self, text: str) -> float:
        log_ratios = [
            math.log(self.probability(1, *bigram) / self.probability(0, *bigram))
            for bigram in self.pairs(text)
        ]
        return sum(log_ratios) / max(len(log_ratios), 1)


@pytest.mark.parametrize(
    ("min_evidence", "broadcast_bytes"), [(0, 0), (14, kneser_ney.BROADCAST_BYTES)]
)
def test_log_ratios_match_reference_models(
    spark, spread_out, monkeypatch, min_evidence, broadcast_bytes
):
    monkeypatch.setattr(kneser_ney, "BROADCAST_BYTES", broadcast_bytes)
    texts, labels = corpus(60)
    model = train_toxicity_model(
        documents(spark, texts), make_labels_df(spark, labels), min_evidence
    )
    vocabulary = {row.word for row in model.classes.vocabulary.words.collect()}
    assert vocabulary == {"", *(INSULTS if min_evidence else " ".join(texts).split())}

    reference = ReferenceModels(texts, labels, vocabulary)
    assert sum(
        reference.probability(0, INSULTS[0], word) for word in [*vocabulary, "*"]
    ) == pytest.approx(1)
    eval_texts = [
        *texts[:6],
        "",
        "never seen",
        f"{INSULTS[0]} {INSULTS[1]} ba",
        generate_text(999, 40),
    ]
    rows = collect_sorted(score_toxicity(documents(spark, eval_texts), model))
    assert [row["log_ratio"] for row in rows] == pytest.approx(
        list(map(reference.log_ratio, eval_texts))
    )
    assert [row["n_words"] for row in rows] == [
        len(text.split()) for text in eval_texts
    ]


def test_job_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    texts, labels = corpus(400)
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(400)]
    # This word appears only in held-out documents, so the model would learn it if their labels leaked.
    texts = [
        f"{text} giveaway" if is_held_out else text
        for text, is_held_out in zip(texts, held_out)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    make_labels_df(spark, map(max, labels, map(int, held_out))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    result_df = queries.toxicity_scores(spark, str(tmp_path))
    assert result_df.dtypes[1:4] == [
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = collect_sorted(result_df)
    assert [(row["held_out"], row["predicted"]) for row in rows] == list(
        zip(held_out, labels)
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )


def test_learns_toxic_bigram_of_benign_words_and_ignores_near_duplicates(spark):
    labels = [doc_id % 2 for doc_id in range(120)]
    phrases = [["go away"] if label else ["go", "away"] for label in labels]
    texts = [
        insert_phrases(generate_text(doc_id, 60), phrases[doc_id], doc_id)
        for doc_id in range(120)
    ]
    near_duplicates = [
        replace_random_words(f"{generate_text(500, 150)} go away bystander", 1, seed)
        for seed in range(60)
    ]
    model = train_toxicity_model(
        documents(spark, texts + near_duplicates),
        make_labels_df(spark, labels + [1] * 60),
    )
    assert {row.word for row in model.classes.vocabulary.words.collect()} == {
        "",
        "go",
        "away",
    }
    eval_texts = [
        f"{generate_text(600, 40)} {suffix}"
        for suffix in ("GO, away! ba", "away ba go ba", "bystander", "onlooker")
    ]
    phrase, separate_words, duplicated_word, unseen_word = collect_sorted(
        score_toxicity(documents(spark, eval_texts), model)
    )
    assert (
        phrase["predicted"],
        separate_words["predicted"],
        duplicated_word["score"],
    ) == (1, 0, unseen_word["score"])


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    texts, labels = corpus(60)
    train_df = documents(spark, texts + EDGE_CASE_TEXTS)
    edge_case_labels_df = literal_rows(
        spark,
        [(None, 1), (0, 0), (1, None), (2, 7), (60, 1), (61, 1)],
        "doc_id long, toxic int",
    )
    model = train_toxicity_model(
        train_df.union(train_df),
        make_labels_df(spark, labels).union(edge_case_labels_df),
    )

    long_text = f"{generate_text(1, 200_000)} " + f"{INSULTS[0]} ba " * 10_000
    rows = [
        (0, texts[0]),
        (0, texts[0]),
        (1, long_text),
        *enumerate(EDGE_CASE_TEXTS, 2),
        (None, texts[1]),
        (None, texts[2]),
    ]
    docs_df = literal_rows(spark, rows, "doc_id long, text string")
    docs_df = docs_df.withColumns(
        dict.fromkeys(["id", "label", "score", "word", "a.b"], lit(1))
    )
    scored = collect_sorted(score_toxicity(docs_df, model))
    assert [(row["doc_id"], row["predicted"]) for row in scored] == [
        (doc_id, int(doc_id in (0, 1))) for doc_id, _ in rows
    ]
    assert scored[0] == scored[1] and scored[2]["n_words"] == 220_000
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_words_do_not_affect_score_when_a_class_is_missing(spark, labels, predicted):
    docs_df = documents(spark, [generate_text(1, 20), generate_text(2, 20), None])
    scored = collect_sorted(
        score_toxicity(
            docs_df, train_toxicity_model(docs_df, make_labels_df(spark, labels))
        )
    )
    assert [row["predicted"] for row in scored] == [predicted, predicted, 0]
    assert scored[0]["score"] == scored[1]["score"]
