"""Test every operator and pipeline stage with empty tables, null and duplicate ids, and conflicting column names."""

import re

import pytest
from pyspark.sql.functions import array, length, lit

import corpus_pipeline
from tests.llm.support import collect_sorted, generate_text, replace_random_words
from tillhouse.llm import (
    alignment,
    embeddings,
    frames,
    licenses,
    line_dedup,
    minhash,
    packing,
    pieces,
    quality,
    repeats,
    secret_scan,
)
from tillhouse.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    WORD_TOKENIZER,
    tokenizer_file,
)
from tillhouse.llm.site_style import extract_main_text
from tillhouse.operators.literals import literal_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "id",
    "doc",
    "row",
    "key",
    "group",
    "KEPT",
    "secrets",
    "matches",
    "ids",
    "n_lines",
    "_word",
    "a.b",
]

OPERATORS = {
    "secrets": secret_scan.redact_secrets,
    "packing": lambda docs: packing.pack_documents(
        docs, tokenizer_file(WORD_TOKENIZER)
    ),
    "quality": lambda docs: quality.score_quality(
        docs, quality.train_quality_model(docs, docs, label_column="doc_id")
    ),
    "lines": line_dedup.remove_repeated_lines,
    "pages": lambda docs: extract_main_text(
        docs, id_column="doc_id", url_column="source", html_column="text"
    ),
    "documents": minhash.drop_near_duplicates,
    "passages": repeats.remove_repeats,
    "licenses": licenses.scan_licenses,
    "vectors": lambda docs: embeddings.near_duplicate_vectors(
        docs.withColumn("embedding", array(length("text"), lit(1))), id_column="doc_id"
    ),
    "pieces": lambda docs: pieces.encode_pieces(
        docs, tokenizer_file(PIECE_MODEL), with_decoded=True
    ),
    "alignment": lambda docs: alignment.align_tokenizers(
        docs, *map(tokenizer_file, (BYTE_TOKENIZER, PIECE_MODEL))
    ),
}


@pytest.fixture
def name(request):
    """An operator or stage. Only those that tokenise need the vocabulary files."""
    if request.param in ("packing", "pieces", "alignment"):
        request.getfixturevalue("vocabularies")
    return request.param


def table(spark, rows):
    rows = literal_rows(
        spark,
        [(doc_id, text, None, None, len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )
    return rows.withColumns({column: lit("extra") for column in CONFLICTING_COLUMNS})


@pytest.mark.parametrize("name", OPERATORS, indirect=True)
def test_operator_returns_one_row_per_input_row(spark, name):
    rows = [
        (0, generate_text(1, 60)),
        (0, generate_text(1, 60)),
        (1, None),
        (2, ""),
        (None, generate_text(1, 60)),
        (None, None),
    ]
    result_df = OPERATORS[name](table(spark, rows))
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert [row["doc_id"] for row in collect_sorted(result_df)] == [
        0,
        0,
        1,
        2,
        None,
        None,
    ]
    assert OPERATORS[name](table(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["lines", "licenses"])
def test_native_operators_avoid_python_udfs_and_cartesian_products(
    spark, name, monkeypatch
):
    captured_dfs = []
    original_materialize = frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    captured_dfs.append(
        OPERATORS[name](
            table(
                spark,
                [
                    (n, f"{generate_text(1, 60)} {generate_text(n, 5):.18}")
                    for n in range(200)
                ],
            )
        )
    )
    assert not any(
        re.search("Python|Pandas|Arrow|Cartesian", df._jdf.queryExecution().toString())
        for df in captured_dfs
    )


@pytest.mark.parametrize(
    "name",
    ["packing", "lines", "documents", "passages", "vectors", "alignment"],
    indirect=True,
)
def test_result_is_recomputed_identically_after_executor_storage_loss(
    spark, spread_out, name
):
    result_df = OPERATORS[name](
        frames.stage(
            table(
                spark, [(doc_id, generate_text(doc_id % 7, 90)) for doc_id in range(30)]
            )
        )
    )
    expected = sorted(map(str, result_df.collect()))

    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.dagScheduler().workerRemoved(
        "worker", jvm_context.env().blockManager().blockManagerId().host(), "lost"
    )
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(map(str, result_df.collect())) == expected


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, vocabularies):
    first_text = generate_text(1, 200)
    second_text = generate_text(2, 200)
    # The token is a fake credential.
    texts = [
        first_text,
        first_text,
        replace_random_words(first_text, 2, 0),
        f"{second_text}\n{first_text}",
        f"{generate_text(3, 80)} token=k3y-0f-t3st",
    ]
    texts += [
        "too short",
        None,
        "$$$ ".join(generate_text(4, 99).split()),
        *(generate_text(seed, 3000) for seed in (5, 6)),
    ]
    table(spark, [*enumerate(texts), (None, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = literal_rows(
        spark, [(0, 1), (3, 1), (4, 1), (7, 0)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    docs, stage_outputs = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for stage_name, apply_stage in corpus_pipeline.STAGES[:-1]:
        apply_stage(spark, docs, str(tmp_path)).write.parquet(
            f"{tmp_path}/{stage_name}"
        )
        docs = spark.read.parquet(f"{tmp_path}/{stage_name}")
        assert docs.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        stage_outputs[stage_name] = {
            row["doc_id"]: row["text"]
            for row in collect_sorted(docs.where("n_chars = length(text)"))
        }
    assert [list(texts_by_id) for texts_by_id in stage_outputs.values()] == [
        [0, 1, 2, 3, 4, 8, 9],
        [0, 2, 3, 4, 8, 9],
        *[[0, 3, 4, 8, 9]] * 2,
    ]
    assert stage_outputs["line_dedup"][3] == second_text and stage_outputs[
        "secret_scans"
    ][4].endswith("token=[REDACTED]")
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {0, 3, 4, 8, 9}


def test_near_duplicate_is_still_dropped_after_line_dedup(spark, tmp_path):
    lines = [generate_text(seed, 40) for seed in range(1, 6)]
    edited_lines = [
        replace_random_words(line, 1, seed) for seed, line in enumerate(lines)
    ]
    texts = [
        lines,
        edited_lines[:2] + lines[2:],
        [generate_text(7, 30), lines[0]],
        [generate_text(8, 50), lines[0]],
    ]
    table(spark, enumerate(map("\n".join, texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    original_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    docs = frames.stage(
        corpus_pipeline.drop_repeated_lines(spark, original_df, str(tmp_path))
    )
    assert {row.doc_id: row.text.split("\n") for row in docs.collect()} == {
        0: lines,
        1: edited_lines[:2],
        3: texts[3][:1],
    }
    assert [
        row["doc_id"]
        for row in collect_sorted(
            corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
        )
    ] == [0, 3]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [0, 0, 3, 4, None]),
        ("line_dedup", [0, 0, 1, 2, 3, None, None]),
        ("minhash_near_dedup", [0, 0, 1, 2, 3, None, None]),
        ("secret_scans", [0, 0, 1, 2, 3, 4, None, None]),
        ("packing", [0, 0, 1, 2, 3, 4, None, None]),
    ],
    indirect=["name"],
)
def test_each_stage_handles_edge_case_input_in_isolation(spark, tmp_path, name, kept):
    # The documents in the data directory are duplicates of each other and unrelated to the stage's input.
    table(spark, [(doc_id, generate_text(9, 60)) for doc_id in range(5)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    literal_rows(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    text = generate_text(1, 60)
    rows = [
        (0, text),
        (0, text),
        (1, None),
        (2, ""),
        (3, generate_text(2, 50_000)),
        (4, text),
        (None, text),
        (None, None),
    ]

    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, table(spark, rows), str(tmp_path)
    )
    if name == "packing":
        assert [
            row["doc_id"] for row in collect_sorted(result_df.where("start = 0"))
        ] == kept
    else:
        assert result_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        actual = [(row["doc_id"], row["text"]) for row in collect_sorted(result_df)]
        assert [doc_id for doc_id, _ in actual] == kept and set(actual) <= set(rows)


def test_pipeline_handles_empty_input(spark, tmp_path, vocabularies):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    literal_rows(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
