"""Test that the token store round-trips the exact IDs the tokenizer library produces for each full text."""

import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cordonlens.llm import queries
from cordonlens.llm.token_store import TokenStore, write_token_store
from cordonlens.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.made_up import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,|1aZéß×水😀\x85\xa0 \x1c\0",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
    "<|",
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def both(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return tokenizer, Encoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def short_texts():
    return [make_random_text(seed, 5 + seed % 40) for seed in range(600)]


@pytest.fixture
def written(spark, short_texts, tmp_path):
    docs = make_documents_df(spark, short_texts).repartition(5)
    return write_token_store(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(queries.TOKENIZER),
        shard_bytes=20_000,
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both, texts):
    tokenizer, encoder = both
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_reads_documents_in_order_across_shards_and_by_id(
    spark, written, short_texts, ids_of, tmp_path
):
    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "shard-0000000-00000-abandoned.bin").write_bytes(b"torn")
    reopened = TokenStore(str(tmp_path))
    expected = [ids_of(text) for text in short_texts]
    rows = reopened.read(spark).orderBy("doc_id").collect()
    assert len(written.shards) > 2
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start for row in rows] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    assert [reopened.document(doc_id).tolist() for doc_id in (0, 311, 599)] == [
        expected[n] for n in (0, 311, 599)
    ]
    with pytest.raises(KeyError):
        reopened.document(600)


def test_compression_dictionary_reduces_size_and_is_validated(
    spark, written, short_texts, ids_of, tmp_path
):
    size_without_dict = sum(
        len(zstandard.compress(np.array(ids_of(text), "<u2").tobytes()))
        for text in short_texts
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*.bin"))
        < 0.85 * size_without_dict
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, ["more"]),
            str(tmp_path),
            resolve_tokenizer_path(queries.TOKENIZER),
        )

    # Deliberately corrupt both the shard and the dictionary.
    shard_path = tmp_path / f"{written.shards[0].name}.bin"
    shard_path.write_bytes(
        shard_path.read_bytes()[:8] + bytes(32) + shard_path.read_bytes()[40:]
    )
    with pytest.raises(ValueError, match="not written with the dictionary"):
        written.document(0)
    (tmp_path / "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(ValueError, match="manifest names"):
        TokenStore(str(tmp_path)).document(599)


def test_handles_edge_case_rows_and_end_id_beyond_uint16(spark, ids_of, tmp_path):
    texts = ["no id", None, "", "a", "b", "b", make_random_text(1, 60_000) + "z" * 5000]
    doc_ids = [None, -5, 1, 2, 2, 2, 1 << 40]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts[::-1], doc_ids[::-1])
    )
    store = write_token_store(
        docs,
        tmp_path.as_uri(),
        resolve_tokenizer_path(queries.TOKENIZER),
        end_id=70_000,
    )
    rows = store.read(spark).orderBy("start").collect()
    assert [row.doc_id for row in rows] == doc_ids
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [
        [*ids_of(text)[:-1], 70_000] for text in texts
    ]


def test_handles_empty_input(spark, tmp_path):
    store = write_token_store(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(queries.TOKENIZER),
    )
    assert store.shards == [] and store.read(spark).collect() == []


def test_token_files_query_on_sample_documents(spark, tiny_dir, ids_of):
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet").sort_values("doc_id")
    token_ids = [np.array(ids_of(text), "<u4") for text in docs["text"]]
    expected = zip(
        docs["doc_id"],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert sorted(map(tuple, queries.token_files(spark, tiny_dir).collect())) == list(
        expected
    )
