"""Test sequence packing and SentencePiece encoding against the reference tokenizer libraries."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text
from tillhouse.llm.packing import SumOfSquaresPacker, WordTokenizer, pack_documents
from tillhouse.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tillhouse.llm.queries import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file

pytestmark = pytest.mark.usefixtures("vocabularies")


def generate_stress_texts() -> list[str | None]:
    rng = random.Random(4)
    fragments = [
        *"aeinst▁ \n\t\r.,;()'0é漢́Σ\x85�",
        "  ",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "\U0001f9ec",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(1500)
    ]
    char_runs = [
        f"{boundary}{char * count}{boundary}"
        for char in " a-"
        for count in range(1, 50)
        for boundary in ("", "b")
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *char_runs,
        "漢字abc" * 20_000,
        generate_text(1, 200_000),
    ]


def test_encode_and_decode_match_sentencepiece(spark):
    texts = generate_stress_texts()
    path = tokenizer_file(PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=path)
    expected = reference.encode([text or "" for text in texts], add_eos=True)
    encoded_df = encode_pieces(documents(spark, texts), path, with_decoded=True)
    assert [(row["ids"], row["decoded"]) for row in collect_sorted(encoded_df)] == list(
        zip(expected, reference.decode(expected))
    )
    assert [
        row["decoded"] for row in collect_sorted(decode_pieces(encoded_df, path))
    ] == reference.decode(expected)


def test_decoding_random_ids_matches_sentencepiece():
    reference = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    rng = random.Random(5)
    id_sequences = [
        [1, *rng.choices([0, *range(3, 400)], k=rng.randint(0, 12)), 2]
        for _ in range(500)
    ]
    model = PieceModel(reference.serialized_model_proto())
    assert model.decode(
        pa.array(id_sequences, pa.list_(pa.int32()))
    ) == reference.decode(id_sequences)


def test_each_placement_minimises_the_sum_of_squared_counts():
    packer, counts, rng = SumOfSquaresPacker(20), [0] * 21, random.Random(6)

    def counts_after_placement(level: int, size: int) -> list[int]:
        return [
            count - (i == level) + (i == level + size) if 0 < i < 20 else 0
            for i, count in enumerate(counts)
        ]

    for item_id in range(300):
        size = rng.randint(1, 20)
        candidate_levels = [
            level for level in range(21 - size) if level == 0 or counts[level]
        ]
        best_level = min(
            candidate_levels,
            key=lambda level: (
                sum(count**2 for count in counts_after_placement(level, size)),
                -level,
            ),
        )
        assert packer.best_level(size) == best_level
        packer.add(item_id, size)
        counts = counts_after_placement(best_level, size)
    assert sum(map(len, packer.finish(min_gap=None))) == 300


def test_packing_emits_each_token_once_with_high_utilisation(spark):
    rng = random.Random(7)
    path = tokenizer_file(WORD_TOKENIZER)
    texts = [
        *generate_stress_texts(),
        *(generate_text(seed, rng.randint(1, 900)) for seed in range(300)),
    ]
    chunks = (
        pack_documents(documents(spark, texts).coalesce(2), path).toArrow().to_pylist()
    )

    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        assert chunk["start"] == len(tokens_by_doc[chunk["doc_id"]])
        tokens_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(encodings)
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert (chunk["offset"], chunk["doc_tokens"]) == (
            sequence_lengths[chunk["sequence_id"]],
            len(tokens_by_doc[chunk["doc_id"]]),
        )
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_word_tokenizer_matches_reference_tokenizer():
    reference = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    rng = random.Random(12)
    characters = [*map(chr, range(0xA1, 0x180)), *"etaoinshrETAOIN" * 20, *".,!?'" * 10]
    words = [
        "".join(rng.choices(characters, k=rng.randint(1, 9))) for _ in range(20_000)
    ]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in WordTokenizer(reference.to_str())(words)
    ]
    assert actual == [
        encoding.ids
        for encoding in reference.encode_batch(words, add_special_tokens=False)
    ]


def test_packing_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(Exception, match="drops white space"):
        pack_documents(
            documents(spark, ["a b"]), tokenizer_file("byte_bpe_50k.json")
        ).collect()
