"""Tests for the count, checksum and digest columns that the built-in jobs derive from operator output."""

import hashlib
import re
import zlib
from array import array
from html import unescape
from importlib import resources

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text
from tests.support import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.queries import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file
from tillhouse.operators.literals import literal_rows

PASSAGE = generate_text(1, 100)
TEXTS = [
    f"a\n{PASSAGE}\nb",
    f"c\n{PASSAGE}\nd",
    f"<{PASSAGE}|{PASSAGE}>",
    generate_text(2, 2000),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS).write.parquet(f"{corpus_dir}/documents.parquet")
    vectors = [
        (5, [1.0, 0.0]),
        (6, [1.0, 0.4]),
        (7, [1.0, 0.9]),
        (8, [-1.0, 0.0]),
        (9, None),
    ]
    literal_rows(spark, vectors, "vec_id long, embedding array<float>").write.parquet(
        f"{corpus_dir}/embeddings.parquet"
    )
    return str(corpus_dir)


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def values(df, sort_key: str = "doc_id") -> list[tuple]:
    return [tuple(row.values())[1:] for row in collect_sorted(df, sort_key)]


def test_packed_segment_checksums_match_token_ids(spark, data_dir, vocabularies):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    token_ids = [
        array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for text in TEXTS
    ]
    segments = queries.packed_sequences(spark, data_dir).collect()
    assert sum(segment.length for segment in segments) == sum(map(len, token_ids))
    for segment in segments:
        doc_token_ids = token_ids[segment.doc_id]
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(doc_token_ids[segment.start :][: segment.length]),
            len(doc_token_ids),
        )


def test_round_trip_digests_match_sentencepiece(spark, data_dir, vocabularies):
    processor = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    encoded = [processor.encode(text or "", add_eos=True) for text in TEXTS]
    expected = [
        (len(ids), sha256(" ".join(map(str, ids))), sha256(processor.decode(ids)))
        for ids in encoded
    ]
    assert values(queries.piece_round_trip(spark, data_dir)) == expected


def test_counts_repeated_passages_and_hashes_remaining_text(spark, data_dir):
    size = len(PASSAGE.encode())
    removals = [
        (size + 2, 1, "ab"),
        (size + 2, 1, "cd"),
        (2 * size, 2, "<|>"),
        *((0, 0, text) for text in TEXTS[3:]),
    ]
    expected = [
        (len((text or "").encode()), *counts, sha256(remaining))
        for text, (*counts, remaining) in zip(TEXTS, removals)
    ]
    assert values(queries.repeated_passages(spark, data_dir)) == expected


def test_removed_lines_are_listed_and_counted(spark, data_dir):
    assert values(queries.deduplicated_lines(spark, data_dir))[:2] == [
        (TEXTS[0], 3, [], 0),
        ("c\nd", 3, [1], 1),
    ]


def test_near_duplicate_documents_match_reference_sql(spark, shop_dir):
    statement = (
        resources.files("tillhouse.llm") / "near_duplicate_documents.sql"
    ).read_text("utf-8")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{shop_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            queries.near_duplicate_documents(spark, shop_dir),
            connection.sql(statement).to_arrow_table(),
        )


def test_page_main_texts_match_article_elements(spark, shop_dir):
    pages = collect_sorted(queries.read_table(spark, shop_dir, "pages"), "page_id")
    articles = (
        re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        for page in pages
    )
    expected = [
        " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert [
        row["text"]
        for row in collect_sorted(queries.page_main_texts(spark, shop_dir), "page_id")
    ] == expected


def test_near_duplicate_embeddings_are_grouped_transitively(spark, data_dir):
    expected = [(1, 5, True), (2, 5, False), (1, 5, False), (0, 8, True), (0, 9, True)]
    assert (
        values(queries.near_duplicate_embeddings(spark, data_dir), "vec_id") == expected
    )
