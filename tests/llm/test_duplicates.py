"""Tests for line, passage, document and vector deduplication against brute-force references."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import bit_count, col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted,
    documents,
    reference_components,
    generate_text,
    replace_random_words,
    split_on_whitespace,
)
from tillhouse.llm import bwt, embeddings, line_dedup, linking, minhash, repeats
from tillhouse.llm.edit_distance import bigram_parity, within_edits
from tillhouse.operators import joins
from tillhouse.operators.literals import literal_rows


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "\U0001f9ec"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def levenshtein_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("limit", [0, 2, 4])
def test_banded_edit_distance_and_parity_bound_agree_with_levenshtein(spark, limit):
    rng = random.Random(limit)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 14))) for _ in range(600)]
    pairs = [(text, apply_random_edits(text, rng.randint(0, 7), rng)) for text in texts]
    left, right = col("a"), col("b")
    parity_diff = bit_count(bigram_parity(left).bitwiseXOR(bigram_parity(right)))
    df = literal_rows(spark, pairs, "a string, b string").select(
        "*", within_edits(left, right, limit), parity_diff
    )
    for a, b, within_limit, diff_bits in df.collect():
        assert within_limit == (
            levenshtein_distance(a, b) <= limit
        ) and diff_bits <= 4 * levenshtein_distance(a, b)


def test_removes_only_near_duplicates_of_earlier_lines(spark, spread_out, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD_LINES", 8)
    monkeypatch.setattr(line_dedup, "SLICE_LINES", 8)
    rng = random.Random(8)
    originals = [
        generate_text(seed, 9)[:length]
        for seed, length in enumerate([5, 15, 16, 17, 24, 31, 32])
    ] + ["a" * 20, " "]
    texts = [
        "\n".join(
            apply_random_edits(rng.choice(originals), rng.randint(0, 4), rng)
            for _ in range(5)
        )
        for _ in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0]]

    seen, expected = [], []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            candidates = (
                other
                for other in seen
                if min(len(line), len(other)) >= 16 and abs(len(line) - len(other)) < 3
            )
            if (
                not split_on_whitespace(line)
                or line not in seen
                and all(levenshtein_distance(line, other) > 2 for other in candidates)
            ):
                retained_lines.append(line)
            seen.append(line)
        expected.append(text and "\n".join(retained_lines))
    assert [
        row["text"]
        for row in collect_sorted(
            line_dedup.remove_repeated_lines(documents(spark, texts), 2, 16)
        )
    ] == expected


def test_removes_short_lines_within_one_edit(spark):
    long_line = "All rights reserved by Acme Inc."
    originals = [
        "Copyright 2023 Acme Inc.",
        long_line,
        "Updated in 2023.",
        "Chapter 1 of 12",
    ]
    near_duplicates = ["Copyright 2024 Acme Inc.", long_line[:-1], "Updated in 2024."]
    distinct = ["Copyright 2019 Acme Inc.", long_line[2:], "Chapter 2 of 12"]
    result = collect_sorted(
        line_dedup.remove_repeated_lines(
            documents(
                spark, ["\n".join(originals), "\n".join(near_duplicates + distinct)]
            )
        )
    )
    assert [row["text"].split("\n") for row in result] == [originals, distinct]


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "chars_per_edit"), [(2, 32, 16), (3, 14, 5)]
)
def test_edit_threshold_scales_with_shorter_line_length(
    spark, spread_out, monkeypatch, max_edits, min_chars, chars_per_edit
):
    monkeypatch.setattr(line_dedup, "CROWD_LINES", 4)
    monkeypatch.setattr(line_dedup, "SLICE_LINES", 4)
    rng = random.Random(max_edits)
    originals = [generate_text(length, 12)[:length] for length in range(3, 36)] + [
        "a" * 16,
        "a" * 32,
    ]
    lines = [
        apply_random_edits(rng.choice(originals), rng.randint(0, 3), rng)
        for _ in range(500)
    ]

    def is_near_duplicate(line: str, other: str) -> bool:
        shorter_len = min(len(line), len(other))
        allowed_edits = (
            max_edits
            if shorter_len >= min_chars
            else min(shorter_len // chars_per_edit, max_edits)
        )
        return (
            abs(len(line) - len(other)) <= allowed_edits
            and levenshtein_distance(line, other) <= allowed_edits
        )

    expected = [
        n
        for n, line in enumerate(lines)
        if split_on_whitespace(line)
        and any(is_near_duplicate(line, other) for other in lines[:n])
    ]
    docs_df = documents(spark, ["\n".join(lines)])
    result_df = line_dedup.remove_repeated_lines(
        docs_df, max_edits, min_chars, chars_per_edit=chars_per_edit
    )
    assert result_df.first().removed_lines == expected


def test_subpartitioning_templated_lines_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD_LINES", 6)
    rng = random.Random(15)
    templates = [
        "Posted in the forum by our member {}{}",
        "Posted in the {} forum {} by a member",
    ]
    templates += ["Seat {} in row {}."]
    fields = [
        ["".join(rng.choices("abé", k=length)) for length in (n % 3 + 2, 6 - n % 3)]
        for n in range(240)
    ]
    lines = [rng.choice(templates).format(*values) for values in fields]
    lines += [apply_random_edits(line, rng.randint(1, 3), rng) for line in lines[:90]]
    rng.shuffle(lines)

    def is_near_duplicate(line: str, other: str) -> bool:
        allowed_edits = min(len(line) // 16, len(other) // 16, 2)
        return (
            Counter(line) - Counter(other)
        ).total() <= allowed_edits and levenshtein_distance(
            line, other
        ) <= allowed_edits

    expected = [
        n
        for n, line in enumerate(lines)
        if any(is_near_duplicate(line, other) for other in lines[:n])
    ]
    assert (
        line_dedup.remove_repeated_lines(documents(spark, ["\n".join(lines)]))
        .first()
        .removed_lines
        == expected
    )
    assert 50 < len(expected) < 280


def test_templated_lines_produce_fewer_candidate_pairs_than_lines(spark, monkeypatch):
    pair_counts = []
    original_match = line_dedup._with_earlier_match

    def match_spy(later, earlier, max_edits):
        later_counts, earlier_counts = (
            Counter(side.select("key", "slice").collect()) for side in (later, earlier)
        )
        pair_counts.append(
            sum(count * earlier_counts[key] for key, count in later_counts.items())
        )
        return original_match(later, earlier, max_edits)

    monkeypatch.setattr(line_dedup, "_with_earlier_match", match_spy)
    rng = random.Random(16)
    names = ["".join(rng.choices(string.ascii_lowercase, k=18)) for _ in range(8000)]
    lines = [f"Posted in the general discussion forum by {name}" for name in names]
    lines += [
        apply_random_edits(line[:42], 1, rng) + line[42:] + "s" for line in lines[:5]
    ]
    removed_df = line_dedup.remove_repeated_lines(documents(spark, lines)).filter(
        "text = ''"
    )
    assert sorted(row.doc_id for row in removed_df.collect()) == list(range(8000, 8005))
    assert sum(pair_counts) < 8000


def test_very_long_lines_are_compared_without_truncation(spark):
    line = generate_text(1, 40_000)
    texts = [
        line,
        f"{line[:100_000]}x{line[100_001:-1]}",
        f"{line}xyz",
        "\n".join([*map(str, range(50_000)), line]),
    ]
    rows = collect_sorted(
        line_dedup.remove_repeated_lines(documents(spark, texts)).drop("text")
    )
    assert [row["removed_lines"] for row in rows] == [[], [0], [], [50_000]]


def test_bwt_interval_expansion_finds_repeated_windows():
    rng = random.Random(9)
    for length in (1, 3, 8):
        strings = [
            bytes(rng.choices(b"\x00a\xff", k=rng.randint(0, 60))) for _ in range(25)
        ] + [b"a" * 30]
        windows = [
            string[start : start + length]
            for string in strings
            for start in range(len(string))
        ]
        window_counts = Counter(windows)
        data = np.frombuffer(b"".join(strings), np.uint8)
        offsets = np.cumsum([0, *map(len, strings)])
        expected = [
            len(window) == length and window_counts[window] > 1 for window in windows
        ]
        assert bwt.find_repeat_starts(data, offsets, length).tolist() == expected


@pytest.mark.parametrize("crowded_bytes", [repeats.CROWDED_BYTES, 900])
def test_removes_exactly_the_bytes_in_repeated_windows(
    spark, spread_out, monkeypatch, crowded_bytes
):
    monkeypatch.setattr(repeats, "CROWDED_BYTES", crowded_bytes)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)
    passage = generate_text(0, 80)
    long_text = generate_text(1, 30_000)
    texts = [
        f"{generate_text(seed, seed)}{passage[seed : 190 + 6 * seed]}{generate_text(-seed - 99, 40)}"
        for seed in range(2, 40)
    ]
    texts += [replace_random_words(passage, 1, seed) for seed in range(10)]
    texts += [
        *EDGE_CASE_TEXTS,
        "z" * 200,
        "y" * 201,
        "abcdefg" * 30,
        "w" * 3000,
        "v" * 199,
        "v" * 199,
    ]
    texts += [long_text, long_text[70_000:70_200]]
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + 200]
        for text in encoded_texts
        for start in range(len(text) - 199)
    )
    for text, row in zip(
        encoded_texts,
        collect_sorted(repeats.remove_repeats(documents(spark, texts))),
        strict=True,
    ):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - 199):
            removed_mask[start : start + 200] |= (
                window_counts[text[start : start + 200]] > 1
            )
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        assert [
            offset for span in row["removed"] for offset in span.values()
        ] == boundaries
        assert (row["n_bytes"], row["kept_bytes"]) == (
            len(text),
            np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
        )


@pytest.mark.parametrize("block_documents", [minhash.BLOCK_DOCUMENTS, 8])
def test_near_duplicate_groups_match_brute_force(
    spark, spread_out, monkeypatch, block_documents
):
    monkeypatch.setattr(
        minhash,
        "BLOCK_BYTES",
        minhash.BLOCK_BYTES * block_documents // minhash.BLOCK_DOCUMENTS,
    )
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", block_documents)
    chain = [generate_text(1, 100)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], 2, seed))
    variants = [
        replace_random_words(generate_text(2, 100), 1 + seed % 4, seed)
        for seed in range(30)
    ]
    boilerplate = [
        f"{generate_text(3, 80)} {generate_text(seed, 12)}" for seed in range(10, 25)
    ]
    threshold_pair = [" ".join(map(str, range(count))) for count in (22, 19)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "One\ttwo", "É", "é"]
    texts += [*chain, *variants, *boilerplate, *threshold_pair]
    random.Random(10).shuffle(texts)

    tokenized = [split_on_whitespace(ascii_lower(text)) for text in texts]
    shingles = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        for words in tokenized
    ]
    component_ids = reference_components(
        len(shingles),
        lambda a, b: 100 * len(shingles[a] & shingles[b])
        >= 85 * len(shingles[a] | shingles[b])
        > 0,
    )
    rows = collect_sorted(
        minhash.near_duplicate_groups(documents(spark, texts), 3, 0.85)
    )
    assert [tuple(row.values()) for row in rows] == [
        (n, len(shingles[n]), root, root == n) for n, root in enumerate(component_ids)
    ]


def generate_templated_text(suffix_words: int, seed: int) -> str:
    return f"{generate_text(3, 160)} {generate_text(seed + 1000, suffix_words)}"


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(
        minhash, "BLOCK_BYTES", minhash.BLOCK_BYTES * 20 // minhash.BLOCK_DOCUMENTS
    )
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 20)


def test_templated_document_groups_match_brute_force(spark, small_blocks):
    # Documents with a short suffix match on the shared template alone; the rest also need similar suffixes.
    texts = [
        generate_templated_text(suffix_words, seed)
        for seed, suffix_words in enumerate([45, *range(14, 50), *range(14, 50)])
    ]
    texts += [
        replace_random_words(texts[30 + seed % 3], seed % 4, seed) for seed in range(50)
    ]
    texts += [
        replace_random_words(
            generate_templated_text(seed % 12, seed), 1 + seed % 3, seed
        )
        for seed in range(100, 160)
    ]
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    component_ids = reference_components(
        len(shingles),
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )
    assert [
        row["component_id"]
        for row in collect_sorted(
            minhash.near_duplicate_groups(documents(spark, texts))
        )
    ] == component_ids
    assert 30 < len(set(component_ids)) < 150


def test_compared_rows_scale_linearly_for_templated_documents(
    spark, small_blocks, monkeypatch
):
    shuffled_text_counts = []
    original_find_roots = linking._find_roots_per_tile

    def find_roots_spy(tiles, payloads, *args):
        shuffled_text_counts.append(
            tiles.count() if ("payload", "string") in payloads.dtypes else 0
        )
        return original_find_roots(tiles, payloads, *args)

    monkeypatch.setattr(linking, "_find_roots_per_tile", find_roots_spy)
    texts = [generate_templated_text(30, seed) for seed in range(600)] + [
        f"{generate_templated_text(30, 7)} more"
    ]
    duplicates_df = minhash.near_duplicate_groups(documents(spark, texts)).filter(
        "NOT kept"
    )
    assert [(row.doc_id, row.component_id) for row in duplicates_df.collect()] == [
        (600, 7)
    ]
    # Comparing every pair of blocks would shuffle each text 30 times.
    assert sum(shuffled_text_counts) < 3 * len(texts)


def test_very_long_documents_are_compared_without_truncation(spark):
    prefix = generate_text(1, 200_000)
    suffix = generate_text(2, 150_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {generate_text(3, 150_000)}",
        replace_random_words(f"{prefix} {suffix}", 3000, 4),
    ]
    assert [
        row["component_id"]
        for row in collect_sorted(
            minhash.near_duplicate_groups(documents(spark, texts))
        )
    ] == [0, 1, 0]


def test_finds_connected_components_when_edges_exceed_block_size(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_LINKS", 2)
    edges_df = literal_rows(
        spark, [(5, 3), (3, 9), (9, 1), (7, 8), (4, 4)], "a long, b long"
    )
    assert dict(linking.components(edges_df).collect()) == {
        1: 1,
        3: 1,
        5: 1,
        9: 1,
        7: 7,
        8: 7,
    }


def test_finds_chain_and_star_components_spanning_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_LINKS", 100)
    chain = random.Random(12).sample(range(-150, 150), 300)
    star = [(2**63 - 1, leaf) for leaf in range(1000, 1300)]
    edges_df = literal_rows(
        spark, [*zip(chain, chain[1:]), *star, *star], "a long, b long"
    )
    expected = dict.fromkeys(chain, -150) | {
        vertex: 1000 for edge in star for vertex in edge
    }
    assert dict(linking.components(edges_df).collect()) == expected


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    unit_vectors = np.zeros((2, 48))
    unit_vectors[0, 0], unit_vectors[1, :2] = 1, (0.9, math.sqrt(1 - 0.81))
    errors = []
    for seed in range(400):
        rotated, signs, factors = embeddings.quantise(unit_vectors, seed)
        errors.append(embeddings.estimate_cosines(signs, factors, rotated)[0, 1] - 0.9)
        assert abs(errors[-1]) < embeddings.error_bounds(factors, 64, 0.9)[0]
    assert abs(np.mean(errors)) < 0.007


def test_buckets_recomputed_per_tile_match_original_assignment():
    tables = embeddings.Tables.sized_for(10**9, 0.9, 1e-4)
    queries = np.random.default_rng(13).integers(
        -127, 128, size=(300, 64), dtype=np.int8
    )
    assigned_buckets = tables.buckets(queries, tables.count)
    for rows, num_tables in [
        (slice(0, 0), 5),
        (slice(7, 8), 0),
        (slice(7, 8), 100),
        (slice(None, None, 3), tables.count),
    ]:
        assert np.array_equal(
            tables.buckets(queries[rows], num_tables),
            assigned_buckets[rows, :num_tables],
        )


def test_lsh_miss_rate_at_threshold_is_close_to_configured_rate():
    rng = np.random.default_rng(14)
    tables = embeddings.Tables.sized_for(10**6, 0.9, 0.01)
    bases = np.linalg.qr(rng.normal(size=(5000, 48, 2)))[0]
    buckets = []
    for unit_vectors in (bases[:, :, 0], bases @ (0.9, math.sqrt(1 - 0.81))):
        rotated = embeddings.quantise(unit_vectors)[0]
        buckets.append(
            tables.buckets(
                np.rint(127 * rotated / np.abs(rotated).max(axis=1)[:, None]),
                tables.count,
            )
        )
    assert 0.005 < np.mean((buckets[0] != buckets[1]).all(axis=1)) < 0.02


@pytest.mark.parametrize("miss_rate", [1e-6, 0])
def test_near_duplicate_vectors_match_brute_force(
    spark, spread_out, monkeypatch, miss_rate
):
    monkeypatch.setattr(embeddings, "BUCKET_VECTORS", 64)
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(120, 32))
    matrix = centres[
        np.append(rng.integers(120, size=300), [0] * 80)
    ] + 0.32 * rng.normal(size=(380, 32))
    matrix = np.vstack([matrix, matrix[:5], 1e200 * matrix[5:7]])
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None, *[1.0] * 31],
        [math.nan] * 32,
        [math.inf] * 32,
        [1.0, 2.0],
    ]
    vectors = [*matrix.tolist(), *invalid_vectors, *invalid_vectors[:-1]]
    df = literal_rows(spark, enumerate(vectors), "vec_id long, embedding array<double>")

    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    adjacency = np.pad(unit_vectors @ unit_vectors.T >= 0.9, (0, 13)) & ~np.eye(
        len(unit_vectors) + 13, dtype=bool
    )
    component_ids = reference_components(len(adjacency), lambda a, b: adjacency[a, b])
    result = collect_sorted(
        embeddings.near_duplicate_vectors(df, miss_rate=miss_rate), "vec_id"
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in enumerate(component_ids)
    ]
    assert [tuple(row.values()) for row in result] == expected


@pytest.mark.parametrize("vectors, share", [(50_000, 0.8), (10**9, 0.55)])
def test_uses_fewer_hash_tables_than_hyperplane_lsh(vectors, share):
    tables = embeddings.Tables.sized_for(vectors, 0.9, 1e-4)
    min_buckets = vectors / embeddings.BUCKET_VECTORS
    collision_prob = (1 - math.acos(0.9) / math.pi) ** math.ceil(math.log2(min_buckets))
    assert (2 * tables.axes) ** tables.frames >= min_buckets
    assert tables.count <= share * math.log(1e-4) / math.log1p(-collision_prob)


@pytest.mark.parametrize(
    "dimension, cosine", [(16, 0.9), (64, 0.7), (64, 0.98), (300, 0.9)]
)
def test_lsh_miss_rate_holds_across_dimensions_and_thresholds(dimension, cosine):
    tables = embeddings.Tables.sized_for(10**6, cosine, 0.01)
    bases = np.linalg.qr(np.random.default_rng(15).normal(size=(4000, dimension, 2)))[0]
    buckets = []
    for unit_vectors in (bases[:, :, 0], bases @ (cosine, math.sqrt(1 - cosine**2))):
        rotated = embeddings.quantise(unit_vectors)[0]
        buckets.append(
            tables.buckets(
                np.rint(127 * rotated / np.abs(rotated).max(axis=1)[:, None]),
                tables.count,
            )
        )
    assert np.mean((buckets[0] != buckets[1]).all(axis=1)) < 0.02


def test_float32_pairs_match_just_above_threshold_but_not_just_below(spark, tmp_path):
    cosines = np.tile([0.90001, 0.89999], 5000)
    bases = np.linalg.qr(np.random.default_rng(16).normal(size=(len(cosines), 64, 2)))[
        0
    ]
    paired_vectors = (
        bases[:, :, 0] * cosines[:, None]
        + bases[:, :, 1] * np.sqrt(1 - cosines**2)[:, None]
    )
    matrix = np.vstack([bases[:, :, 0], paired_vectors]).astype(np.float32)
    pq.write_table(
        pa.table({"vec_id": range(len(matrix)), "embedding": list(matrix)}),
        tmp_path / "vectors.parquet",
    )
    result = collect_sorted(
        embeddings.near_duplicate_vectors(spark.read.parquet(str(tmp_path))), "vec_id"
    )
    link_counts = np.array([row["n_links"] for row in result])
    assert link_counts[::2].mean() >= 0.999 and link_counts.max() == 1
    assert not link_counts[1::2].any()
