"""Parity tests against the tokenizer libraries and round-trip tests for token files."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import get, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    table,
)
from tillroll.llm.tokens.bit_packing import bits_needed, pack, unpack
from tillroll.llm.tokens.chunk_table import (
    TOKEN_IDS_TYPE,
    ChunkCache,
    split_into_chunks,
    shared_chunks,
)
from tillroll.llm.tokens.sentence_pieces import (
    SentencePieceSegmenter,
    decode_pieces,
    encode_pieces,
)
from tillroll.llm.tokens.shard_format import CorruptShardError, ShardWriter, TokenShard
from tillroll.llm.tokens.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from tillroll.llm.tokens.vocabularies import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file
from tillroll.llm.tokens.word_pieces import WordEncoder

TEXT_FRAGMENTS = [
    *" \n\r\t▁\u00a0\u3000\u0301\x85'é1.Σ中😀",
    " ",
    "  ",
    "the",
    "s",
    "<|startoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), min_size=1
)
thorough_settings = settings(max_examples=300, deadline=None, database=None)


def test_per_word_sentencepiece_encoding_matches_full_text_encoding():
    model = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    segmenter = SentencePieceSegmenter(model)
    cache = ChunkCache()

    @thorough_settings
    @given(edge_case_texts)
    def check(texts):
        ids = cache.encode(segmenter.cut(pa.array(texts)), segmenter.segment)
        assert ids.to_pylist() == model.encode(texts, num_threads=1)

    check()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_encoder_matches_full_text_encoding(name):
    path = tokenizer_file(name)
    tokenizer = Tokenizer.from_file(path)
    encoder = WordEncoder(path)

    @thorough_settings
    @given(edge_case_texts)
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    check()


@pytest.mark.parametrize(("max_bytes", "expected"), [(1000, b"abcd"), (0, b"abccda")])
def test_chunk_is_segmented_once_while_cache_has_capacity(max_bytes, expected):
    cache_misses = []

    def segment(chunks):
        cache_misses.extend(chunks)
        return pa.array([list(chunk) for chunk in chunks], TOKEN_IDS_TYPE)

    cache = ChunkCache(max_bytes=max_bytes)
    for text in (b"abacab", b"cdaadc"):
        data = np.frombuffer(text, np.uint8)
        offsets = np.array([0, 2, 2, 6])
        ids = cache.encode(split_into_chunks(data, offsets, np.arange(6)), segment)
        assert ids.to_pylist() == [list(text[:2]), [], list(text[2:])]
    assert b"".join(cache_misses) == expected


@pytest.mark.parametrize(
    ("max_chunks", "expected"), [(9, ["all", "two"]), (1, ["all"]), (0, [])]
)
def test_shared_chunks_selects_words_in_the_most_partitions(
    spark, max_chunks, expected
):
    model = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    texts = ["all two one one", "two all", "all all own"]
    segmenter = SentencePieceSegmenter(model)
    docs = spark.range(3, numPartitions=3).select(get(lit(texts), "id").alias("text"))
    actual = shared_chunks(docs, segmenter.cut, segmenter.segment, max_chunks).collect()
    assert sorted(actual) == [
        (f"▁{word}".encode(), model.encode(word)) for word in expected
    ]


@pytest.mark.parametrize("max_shared_words", [1000, 0])
def test_encoding_matches_sentencepiece_on_edge_case_and_duplicate_texts(
    spark, max_shared_words
):
    model_file = tokenizer_file(PIECE_MODEL)
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:-1] * 3
    model = SentencePieceProcessor(model_file=model_file)
    docs = documents(spark, texts).withColumn("ids", lit("clashing"))
    encoded_df = encode_pieces(docs, model_file, max_shared_words=max_shared_words)
    rows_by_id = collect_by_id(
        encoded_df.withColumn("decoded", decode_pieces("ids", model_file))
    )
    for n, text in enumerate(texts):
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        assert rows_by_id[n] == (n, text, ids, model.decode(ids))
    assert encode_pieces(documents(spark, []), model_file).collect() == []


def test_decode_handles_null_and_out_of_vocabulary_ids(spark):
    df = table(
        spark, [(0, None), (1, []), (2, [None, 10**6])], "doc_id long, ids array<int>"
    )
    rows_by_id = collect_by_id(
        df.withColumn("text", decode_pieces("ids", tokenizer_file(PIECE_MODEL)))
    )
    assert [rows_by_id[n].text.split() for n in range(3)] == [[], [], ["⁇", "⁇"]]


@thorough_settings
@given(st.data(), st.integers(1, 32))
def test_bit_packing_round_trips_any_slice_at_any_width(data, width):
    values = data.draw(st.lists(st.integers(0, 2**width - 1), max_size=40))
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in "ab")
    packed = pack(np.array(values, np.uint32), width)
    expected_int = sum(value << width * index for index, value in enumerate(values))
    assert packed == expected_int.to_bytes(-(-width * len(values) // 8), "little")
    unpacked = unpack(np.frombuffer(packed, np.uint8), width, start, stop)
    assert unpacked.tolist() == values[start:stop]


def test_bit_width_is_minimal_and_overflow_raises():
    assert list(map(bits_needed, (0, 1, 31_999, 65_535, 65_536))) == [1, 1, 15, 16, 17]
    with pytest.raises(ValueError, match="15 bits"):
        pack(np.array([1 << 15]), 15)


def test_shard_supports_random_access_and_detects_corruption():
    rng = np.random.default_rng(1)
    rows = [
        rng.integers(0, 1 << 15, size).tolist()
        for size in (3, 1, 70_001, 5, 140_000, 9)
    ]
    writer = ShardWriter(width=15)
    writer.add(pa.array([None, -4, 0, 2]), pa.array(rows[:4], TOKEN_IDS_TYPE))
    writer.add(pa.array([7, 8]), pa.array(rows[4:], TOKEN_IDS_TYPE))
    content = writer.content(place=0)
    shard = TokenShard(content)
    flat_ids = [token_id for row in rows for token_id in row]
    assert len(content) < len(flat_ids) * 15 / 8 + 300
    assert [shard.document(doc_id).tolist() for doc_id in (-4, 0, 2, 7, 8)] == rows[1:]
    for start, stop in np.sort(rng.integers(0, len(flat_ids) + 1, (20, 2))).tolist():
        assert shard.tokens(start, stop).tolist() == flat_ids[start:stop]
    with pytest.raises(KeyError):
        shard.document(1)
    for corrupted in (content[:-1], content[:70], content[1:], content[:-9] + bytes(9)):
        with pytest.raises(CorruptShardError):
            list(TokenShard(corrupted).blocks())


def test_token_files_round_trip_in_doc_id_order(spark, cluster_like, tmp_path):
    rng = random.Random(2)
    output_dir = str(tmp_path / "ids")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    texts = [
        generate_prose(rng, rng.randrange(200)) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    rows = sorted(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    rows = [(None, "no id"), *rows, rows[-1]]
    docs = table(
        spark, [(*row, "x") for row in rows], "doc_id long, text string, version string"
    )
    write_token_files(docs, output_dir, tokenizer_path, end_id=1, tokens_per_file=100)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected_ids))
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected_ids

    file_names = [
        row.file for row in read_manifest(spark, output_dir).orderBy("start").collect()
    ]
    shards = [
        TokenShard(np.memmap(f"{output_dir}/shards/{name}", mode="r"))
        for name in file_names
    ]
    stream = np.concatenate([shard.tokens(0, shard.n_tokens) for shard in shards])
    assert len(shards) > 8 and {shard.width for shard in shards} == {16}
    assert stream.tolist() == [token_id for row in expected_ids for token_id in row]

    (tmp_path / "ids" / "shards" / file_names[1]).write_bytes(b"")
    with pytest.raises(FileNotFoundError, match=file_names[1]):
        read_token_files(spark, output_dir)


def test_empty_corpus_round_trips_and_overwrite_raises(spark, tmp_path):
    arguments = (
        documents(spark, []),
        str(tmp_path / "ids"),
        tokenizer_file(WORD_TOKENIZER),
        1,
    )
    write_token_files(*arguments)
    assert read_token_files(spark, arguments[1]).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(*arguments)
