"""End-to-end tests of the corpus queries and pipeline on complete data directories."""

import html
import random
import re
import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, generate_prose, table
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.llm import queries
from tillroll.llm.__main__ import main
from tillroll.llm.tables import DOCUMENT_COLUMNS
from tillroll.llm.tokens.vocabularies import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file
from tillroll.sql_definitions import load_sql_definition

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def read_parquet_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_line_losses,
        queries.benchmark_overlap,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
    ],
)
def test_query_matches_sql_definition(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        rows = connection.execute(load_sql_definition(query.__name__)).fetchall()
        column_names = [column[0] for column in connection.description]
    expected = [dict(zip(column_names, row, strict=True)) for row in rows]
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)


@pytest.mark.parametrize(
    ("query", "source", "truth", "answer", "fold", "folds"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", 1, 3),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 1, 3),
        (queries.quality_scores, "labels", "quality", "predicted", 2, 4),
    ],
)
def test_accuracy_on_held_out_documents(
    spark, data_dir, query, source, truth, answer, fold, folds
):
    predictions = collect_by_id(query(spark, data_dir))
    assert len(predictions) == len(read_parquet_rows(data_dir, "documents"))
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1
    pairs = [
        (predictions[record["doc_id"]], record[truth])
        for record in read_parquet_rows(data_dir, source)
    ]
    assert (
        np.mean([row[answer] == label for row, label in pairs if row.held_out]) >= 0.96
    )


def test_round_trips_match_sentencepiece_library(spark, data_dir):
    model = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    expected = []
    for doc in read_parquet_rows(data_dir, "documents"):
        ids = model.encode(doc["text"], add_bos=True, add_eos=True)
        payloads = (np.array(ids, "<u4"), model.decode(ids).encode())
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(queries.piece_round_trips(spark, data_dir).collect()) == sorted(
        expected
    )


def test_packed_token_ids_match_tokenizers_library(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    texts = dict(
        sorted(
            (doc["doc_id"], doc["text"])
            for doc in read_parquet_rows(data_dir, "documents")
        )
    )
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in texts.values()
    ]
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    offsets = accumulate(map(len, ids[:-1]), initial=0)
    expected = zip(texts, offsets, map(len, ids), checksums, strict=True)
    assert sorted(queries.packed_token_index(spark, data_dir).collect()) == list(
        expected
    )


def test_page_texts_match_article_content(spark, data_dir):
    actual = collect_by_id(queries.page_texts(spark, data_dir), "page_id")
    for page in read_parquet_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_query_runs_from_command_line(spark, data_dir, tmp_path):
    main(["page_texts", data_dir, f"{tmp_path}/texts"])
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(
        read_parquet_rows(data_dir, "pages")
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    footer = generate_prose(rng, 12)
    item = generate_prose(rng, 30).rstrip(".")
    clean = [generate_prose(rng, 150) for _ in range(80)]
    # The low-quality documents are synthetic text, deliberately corrupted for this test.
    low_quality = [
        generate_prose(rng, 80).upper().replace(" ", "!! ") for _ in range(30)
    ]
    bodies = [generate_prose(rng, 100) for _ in range(5)]
    long_text = generate_prose(rng, 2000)
    injected = [
        clean[0],
        f"{clean[1]} more",
        f"{generate_prose(rng, 100)} {item}",
        f"{long_text} {item}",
    ]
    texts = clean + low_quality + [f"{body}\n{footer}" for body in bodies] + injected
    inputs = {
        "documents": (
            [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)],
            DOCUMENT_SCHEMA,
        ),
        "labels": (
            [(n, int(n < 80)) for n in range(20, 100)],
            "doc_id long, quality int",
        ),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in inputs.items():
        table(spark, rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    actual = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    expected = dict(enumerate(clean)) | dict(enumerate(bodies, 110)) | {114: texts[114]}
    assert {n: row.text for n, row in actual.items()} == expected | {
        118: f"{long_text} "
    }
    model = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    for row in actual.values():
        assert (model.decode(row.ids), row.n_chars) == (row.text, len(row.text))
        assert row.is_lossless


@pytest.mark.parametrize(
    "function", [function for _, function in corpus_pipeline.STAGES]
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, data_root, function
):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[4], (None, "no id", "en", "web", 5), (None,) * 5]
    extra_columns = ("ids", "n_lines", "contaminated", "bytes_before", "quality_score")
    schema = ", ".join([DOCUMENT_SCHEMA, *(f"{name} string" for name in extra_columns)])
    docs = table(spark, [(*row, *extra_columns) for row in rows], schema)
    result_df = function(spark, docs, f"{data_root}/sf0.001")
    added_columns = (
        ["ids", "n_tokens", "is_lossless"]
        if function is corpus_pipeline.tokenise
        else []
    )
    assert result_df.columns == [*DOCUMENT_COLUMNS, *added_columns]
    assert set() < {row[:5] for row in result_df.collect()} <= set(rows)
    assert function(spark, docs.limit(0), f"{data_root}/sf0.001").collect() == []
