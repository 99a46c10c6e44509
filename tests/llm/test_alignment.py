"""Test tokenizer alignment against full-text encoding by the tokenizer libraries and brute-force counts."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text
from tillhouse.llm import queries, spill_counts, token_links
from tillhouse.llm.alignment import align_tokenizers
from tillhouse.llm.frames import stage
from tillhouse.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    WORD_TOKENIZER,
    tokenizer_file,
)
from tillhouse.llm.spill_counts import (
    RUN_SCHEMA,
    SpillBuffer,
    aggregate_document_counts,
    encode_pair_keys,
)
from tillhouse.llm.token_links import TokenAligner, Vocabulary
from tillhouse.operators.literals import literal_rows

FRAGMENTS = [
    *"ab1.'é漢\U0001f9ec\u0301\ufeff",
    *"   \n\r\t\x00\x1f\x85\xa0\u1680\u2003\u3000",
]
FRAGMENTS += ["the", "'s", "<s>", "<0x41>", "<|endoftext|>", "ing"]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


def tokenize_with_offsets(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Return a list of ``(token_id, start_byte, end_byte)`` tuples for each tokenizer."""
    tokenizer_a, tokenizer_b = libraries()
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [[], []]
    return [
        [
            (token_id, *span)
            for token_id, span in zip(
                ids, pairwise(accumulate(map(len, tokens), initial=0))
            )
        ]
        for ids, tokens in [(encoding.ids, encoding.tokens), (b_ids, b_bytes)]
    ]


def plain_alignment(
    text: str | None,
) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    a_tokens, b_tokens = tokenizations = tokenize_with_offsets(text)
    boundaries = sorted(
        {0, *(end for *_, end in a_tokens)} & {0, *(end for *_, end in b_tokens)}
    )
    groups = [
        "|".join(
            ",".join(
                str(token_id) for token_id, start, _ in tokens if low <= start < high
            )
            for tokens in tokenizations
        )
        for low, high in pairwise(boundaries)
    ]
    links = [
        (a, b)
        for a, a_start, a_end in a_tokens
        for b, b_start, b_end in b_tokens
        if a_start < b_end and b_start < a_end
    ]
    return len(a_tokens), len(b_tokens), groups, links


def reference_weights(
    links_per_row: list[list[tuple[int, int]]],
) -> list[tuple[int, int]]:
    counts = Counter(link for links in links_per_row for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        (
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
        )
        for links in links_per_row
    ]


def generate_edge_case_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(FRAGMENTS + ["▁"] * (n % 9 == 0), k=rng.randint(0, 30)))
        for n in range(count)
    ]


@pytest.mark.usefixtures("vocabularies")
@pytest.mark.parametrize("memory_bytes", [token_links.MEMORY_BYTES, 3000])
def test_per_word_alignment_matches_full_text_encoding(monkeypatch, memory_bytes):
    monkeypatch.setattr(token_links, "MEMORY_BYTES", memory_bytes)
    vocab_a = Vocabulary.byte_level(
        Path(tokenizer_file(BYTE_TOKENIZER)).read_text("utf-8")
    )
    aligner = TokenAligner(
        vocab_a,
        Vocabulary.sentence_piece(Path(tokenizer_file(PIECE_MODEL)).read_bytes()),
    )
    for texts in [
        *(generate_edge_case_texts(500, seed) for seed in (1, 2, 1)),
        ["▁"],
        [""],
        [" "],
    ]:
        actual, expected = aligner.align(pa.array(texts)), list(
            map(plain_alignment, texts)
        )
        assert list(zip(*actual[:5])) == [
            (n_a, n_b, len(groups), len(links), ";".join(groups).encode())
            for n_a, n_b, groups, links in expected
        ]
        assert actual.links.tolist() == [
            encode_pair_keys(b, a) for *_, links in expected for a, b in links
        ]


@pytest.mark.usefixtures("vocabularies")
def test_byte_level_vocabulary_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.byte_level(Path(tokenizer_file(WORD_TOKENIZER)).read_text("utf-8"))


@pytest.mark.parametrize("fan_in", [spill_counts.FAN_IN, 3])
def test_merging_runs_aggregates_counts_and_maxima_across_spills(
    spark, spread_out, monkeypatch, fan_in
):
    monkeypatch.setattr(spill_counts, "FAN_IN", fan_in)
    rng, runs, links = random.Random(3), [], {}
    for spill_id in range(11):
        buffer = SpillBuffer()
        for sizes in ([4, 0, 30], [3000 * (spill_id < 2), 1]):
            major_keys = np.array(rng.choices([0, 1, 64, 65, 2**20 - 1], k=sum(sizes)))
            minor_keys = np.array(
                [rng.randrange(3 if spill_id % 2 else 2000) for _ in major_keys]
            )
            pairs = zip(minor_keys.tolist(), major_keys.tolist())
            for doc_index, size in zip(
                buffer.add(
                    encode_pair_keys(major_keys, minor_keys), np.array(sizes)
                ).tolist(),
                sizes,
            ):
                links[spill_id, doc_index] = [next(pairs) for _ in range(size)]
        runs += [(spill_id, *run) for run in buffer.runs()]
    actual = aggregate_document_counts(
        stage(literal_rows(spark, runs, f"spill long, {RUN_SCHEMA}"))
    ).collect()
    expected = [
        (*key, *weights)
        for key, weights in zip(links, reference_weights(list(links.values())))
        if links[key]
    ]
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.usefixtures("vocabularies")
def test_token_alignments_match_reference_counts_and_digests(
    spark, spread_out, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(60, 4),
        *(generate_text(seed % 8, 120) for seed in range(12)),
        "x" * 3000,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    alignments = list(map(plain_alignment, texts))
    weights = reference_weights([links for *_, links in alignments])
    digests = [
        hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        for _, _, groups, _ in alignments
    ]
    result_df = queries.token_alignments(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert [tuple(row.values()) for row in collect_sorted(result_df)] == [
        (doc_id, n_a, n_b, len(groups), len(links), *weights[doc_id], digests[doc_id])
        for doc_id, (n_a, n_b, groups, links) in enumerate(alignments)
    ]


@pytest.mark.usefixtures("vocabularies")
def test_document_larger_than_spill_buffer_is_fully_aligned(spark):
    num_words = spill_counts.SPILL_RECORDS + 1
    docs = documents(
        spark, ["a " * (num_words - 1) + "a", "a " * 2_200_000 + "a", "a"]
    ).coalesce(1)
    tokenizer_paths = tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL)
    long_doc, _, short_doc = collect_sorted(
        align_tokenizers(docs, *tokenizer_paths, lambda groups: groups[-40:].decode())
    )
    assert (long_doc["n_groups"], long_doc["n_best"], long_doc["count_sum"]) == (
        num_words,
        num_words,
        num_words * (num_words + 2_200_002),
    )
    assert (short_doc["groups"], short_doc["count_sum"]) == (
        plain_alignment("a")[2][0],
        num_words + 2_200_002,
    )
