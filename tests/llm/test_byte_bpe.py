"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import sys
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ridemill.llm import byte_bpe
from ridemill.llm.arrays import list_array
from ridemill.llm.pieces import pretokenize
from ridemill.llm.vocabularies import SPLIT_PATTERN, Vocabulary
from ridemill.llm.words import WordTokenCache, split_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import get_physical_plan

EDGE_CASE_TEXTS = [
    "it's they'LL   we've\n\n  x \n",
    "a    b é 　\u0085  c\x1c d",
    "<|endoftext|> 12345 ١٢٣",
    "aaaaaaa " + "a" * 255 + " " + "ab" * 3000 + " " * 700 + "=" * 5000,
    generate_text(1, 150_000),
]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request):
    return Vocabulary.load(request.param)


def build_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary):
    rows = EDGE_CASE_ROWS + list(enumerate(EDGE_CASE_TEXTS, 10))
    encoded = documents(spark, rows, "ids").withColumn(
        "mine", byte_bpe.encode("text", vocabulary)
    )
    result = encoded.withColumn("decoded", byte_bpe.decode("mine", vocabulary))
    assert "Exchange" not in get_physical_plan(result)
    reference_encode = build_reference_encoder(vocabulary.ranks())
    actual = result.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.mine == reference_encode(row.text or "")
        assert (row.decoded.decode(), row.ids) == (row.text or "", "mine")


def test_encode_and_verify_matches_tiktoken_in_one_udf_pass(spark, vocabulary):
    verified = byte_bpe.encode_and_verify("text", vocabulary).alias("checked")
    result = (
        documents(spark, EDGE_CASE_ROWS)
        .select("text", verified)
        .select("text", "checked.*")
    )
    assert get_physical_plan(result).count(") ArrowEvalPython") == 1
    reference_encode = build_reference_encoder(vocabulary.ranks())
    assert all(
        row.round_trips and row.ids == reference_encode(row.text or "")
        for row in result.collect()
    )


def test_pretokenize_matches_tiktoken_for_every_code_point():
    # The last byte merges with the preceding character only if there is no split between them.
    pairs = [bytes([byte, last]) for byte in range(256) for last in b"a1!"]
    tokens = [bytes([byte]) for byte in range(256)] + pairs
    ranks = {token: rank for rank, token in enumerate(tokens)}
    merge_ranks = byte_bpe.MergeRanks(ranks)
    reference_encode = build_reference_encoder(ranks)
    code_points = (
        point for point in range(sys.maxunicode + 1) if not 0xD800 <= point < 0xE000
    )
    for batch in batched(map(chr, code_points), 1 << 16):
        text = "".join(f"{character}a{character}1{character}!\n" for character in batch)
        ids, _ = merge_ranks.encode(pa.array(pretokenize(text), pa.binary()))
        assert np.array_equal(ids, reference_encode(text)), f"from U+{ord(batch[0]):X}"


def test_encode_matches_tiktoken_for_recent_unicode_characters(spark, vocabulary):
    text = "x\U000323b0's \u088f'll \U00011de0't"
    ids = (
        documents(spark, [(1, text)])
        .select(byte_bpe.encode("text", vocabulary))
        .first()[0]
    )
    assert ids == build_reference_encoder(vocabulary.ranks())(text)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=12),
    st.lists(st.text("abc", min_size=1, max_size=40), min_size=1, max_size=6),
)
@example(tokens=["aaa"], pieces=["aaa", "aaa"])
def test_arbitrary_ranks_merge_leftmost_first_in_short_and_long_pieces(tokens, pieces):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    pieces.append(pieces[0] * 30)
    ids = list_array(*byte_bpe.MergeRanks(ranks).encode(pa.array(pieces, pa.binary())))
    assert ids.to_pylist() == list(map(build_reference_encoder(ranks, ".+"), pieces))


def test_empty_table_and_null_ids_produce_empty_output(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.tiktoken")
    assert (
        documents(spark, []).select(byte_bpe.encode("text", vocabulary)).collect() == []
    )
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
    assert null_ids_df.select(byte_bpe.decode("ids", vocabulary)).first()[0] == b""


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.tiktoken")
    # Synthetic, deliberately corrupted text.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    ids = invalid_df.select(byte_bpe.encode("text", vocabulary)).first()[0]
    assert ids == build_reference_encoder(vocabulary.ranks())("a�b")


def test_full_cache_stays_within_capacity_and_returns_correct_ids():
    def encode_as_bytes(words):
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordTokenCache(encode_as_bytes, capacity_bytes=2_000)
    for seed in range(5):
        text = generate_text(seed, 400)
        ids, _ = cache.encode(split_words(pa.array([text])))
        assert bytes(ids.tolist()) == text.replace(" ", "").encode()
        assert cache.size_bytes <= 2_000
