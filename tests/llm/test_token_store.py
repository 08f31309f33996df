"""Test lossless round trips through grammar compression and the token store."""

from itertools import product
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ridemill.llm import caching_encoder
from ridemill.llm.arrays import list_array
from ridemill.llm.caching_encoder import CachingEncoder
from ridemill.llm.grammar import Grammar
from ridemill.llm.token_store import TokenStore
from ridemill.llm.vocabularies import Vocabulary
from ridemill.llm.words import worker_memo
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.settings import session_setting

END_ID = 2
ROWS = EDGE_CASE_ROWS + [
    (6, "IT'S it's 'Tis ΟΔΟΣ İ x<|endoftext|>y <|ENDOFTEXT|> ́a 0 007 a b  \u0085"),
    (7, generate_text(7, 30_000)),
    (
        8,
        "Word. ÉTÉ!! Straße, МИР?! end|> a.b a.' J\u030c. x×y. ſ. 'Quoted' it's, _x_ A1. ... İ!",
    ),
    *((doc_id, generate_text(doc_id % 9, 60)) for doc_id in range(200, 10, -1)),
]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 20), st.data())
def test_grammar_expands_any_range_to_original_ids(pattern, repeats, data):
    ids = np.array(pattern * repeats + [70_000])
    grammar = Grammar.from_bytes(**Grammar.compress(ids).to_bytes())
    start, stop = (data.draw(st.integers(0, len(ids) + 1)) for _ in range(2))
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_nested_rules_compress_repeated_sequences():
    passage = np.random.default_rng(0).integers(0, 50_000, 200)
    for ids in (np.tile(passage, 300), np.zeros(60_000, int)):
        grammar = Grammar.compress(ids)
        assert len(grammar.sequence) + grammar.rules.size < len(ids) / 30
        assert grammar.lengths[grammar.sequence].sum() == len(ids)


def test_grammar_round_trips_symbols_beyond_uint16_range():
    ids = np.tile(np.arange(70_000), 5)
    assert (
        Grammar.from_bytes(**Grammar.compress(ids).to_bytes()).expand() == ids
    ).all()


def test_word_splitting_preserves_token_ids_across_unicode_characters():
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    characters = [
        chr(code_point) for code_point in (*range(0x600), *range(0x2000, 0x2130))
    ]
    texts = [f"A{char}! {char}b.) A{char} B.{char} C{char}'s" for char in characters]
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    actual = list_array(*CachingEncoder.of(vocabulary).encode(pa.array(texts)))
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


def test_uncached_words_are_packed_into_few_tokenizer_inputs():
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    encoder = CachingEncoder.of(vocabulary)
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    text = "it's 42 " + " ".join(map("".join, product("aéqxя", repeat=5))) + " a.b"
    tokenizer_spy = mock.Mock(wraps=tokenizer, model=tokenizer.model)
    worker_memo.cache_clear()
    with mock.patch.object(
        caching_encoder, "Tokenizer", mock.Mock(from_buffer=lambda _: tokenizer_spy)
    ):
        ids, _ = encoder.encode(pa.array([text]))
    worker_memo.cache_clear()
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert (
        0
        < sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        < 300
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_store_returns_reference_token_ids_in_document_order(spark, tmp_path, file):
    vocabulary = Vocabulary.load(file)
    store = TokenStore(spark, str(tmp_path))
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        store.write(
            documents(spark, ROWS, "run", "start", "ids"), vocabulary, END_ID, 2_000
        )
    assert len(list(Path(store.path, "shards").glob("*.parquet"))) > 1

    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    corpus_ids = []
    expected = []
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] or 0, row[1])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        expected.append((doc_id, len(corpus_ids), len(ids), ids))
        corpus_ids += ids
    stored_rows = store.documents().orderBy("start").collect()
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in stored_rows] == expected

    for start, stop in (
        (3, 9),
        (len(corpus_ids) - 9_000, len(corpus_ids) + 5),
        (7, 7),
        (10**9, 10**10),
    ):
        chunks = sorted(store.window(start, stop).collect())
        assert (
            unpack_token_ids(b"".join(chunk.ids for chunk in chunks))
            == corpus_ids[start:stop]
        )


@pytest.mark.parametrize("text", ["'a copy'", "concat(repeat('one header ', 9), id)"])
def test_skewed_doc_ids_are_distributed_across_tasks_in_deterministic_order(
    spark, tmp_path, text
):
    docs_df = spark.range(0, 400, 1, 4).selectExpr(
        "bigint(NULL) AS doc_id", f"{text} AS text"
    )
    parallel_store, serial_store = (
        TokenStore(spark, str(tmp_path / name)) for name in ("spread", "single")
    )
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        parallel_store.write(docs_df, vocabulary, END_ID)
    serial_store.write(docs_df.coalesce(1), vocabulary, END_ID)
    assert max(len(shard.doc_ids) for shard in parallel_store.shards().collect()) <= 100
    stored_rows = parallel_store.documents().orderBy("start").collect()
    assert (
        len(stored_rows) == 400
        and stored_rows == serial_store.documents().orderBy("start").collect()
    )


def test_empty_input_creates_empty_store_that_rejects_overwrite(spark, tmp_path):
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), vocabulary, END_ID)
    assert store.documents().collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(documents(spark, ROWS), vocabulary, END_ID)
