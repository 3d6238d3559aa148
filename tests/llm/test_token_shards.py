"""Test token ids against the reference tokenizer, and shards with an exact round trip."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from pith.llm.feistel import FeistelPermutation
from pith.llm.token_shards import TokenShards, pack_sequences, read_shards, write_shards
from pith.llm.tokens import Tokenizer
from tests.helpers import multiset, rows
from tests.llm.helpers import documents, random_text, with_clashing_columns

TOKENIZER = Tokenizer()
PAIRS = [(n, random_text(n, 5 * n)) for n in range(30)]
PAIRS += [
    (30, None),
    (None, "é 😀 <|endoftext|>"),
    PAIRS[3],
    (31, random_text("long", 5000)),
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("  \n\t\xa0\x85 　\x1cast'1.é😀€") | st.text(), max_size=6))
def test_distinct_word_encoding_matches_full_text_encoding(texts):
    array = pa.array(["before ", *texts])[1:]
    tokens, offsets = TOKENIZER.encode(array)
    expected = [TOKENIZER.encoding.encode_ordinary(text) for text in texts]
    assert [ids.tolist() for ids in np.split(tokens, offsets[1:])[:-1]] == expected
    assert TOKENIZER.count(array).to_pylist() == list(map(len, expected))


@given(st.integers(0, 3000), st.text(max_size=3))
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = FeistelPermutation(size, key)
    values = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(values)), values)
    assert np.array_equal(permutation.backward(permutation.forward(values)), values)


def test_permutations_are_uncorrelated_across_keys_and_scale_to_large_ranges():
    values = np.arange(10_000)
    orderings = [
        values,
        *(FeistelPermutation(10_000, key).forward(values) for key in "ab"),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.05
    large_permutation = FeistelPermutation(10**15, "a")
    assert np.array_equal(
        large_permutation.backward(large_permutation.forward(values)), values
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("shards") / "epoch 0%"
    sequences = pack_sequences(
        with_clashing_columns(documents(spark, PAIRS)), TOKENIZER, length=64
    )
    write_shards(sequences, str(path), "key", shard_sequences=50, n_waves=2)
    return path


def test_inverting_permutation_restores_documents(spark, folder):
    shards = TokenShards.open(folder.as_uri())
    records = np.array([tokens for _, tokens in shards.read()])
    slots = FeistelPermutation(shards.n_sequences, "key").forward(
        np.arange(shards.n_sequences)
    )
    stream = records[slots][records[slots] != shards.padding]
    *doc_tokens, remainder = np.split(
        stream, np.flatnonzero(stream == shards.end_of_document) + 1
    )
    assert [TOKENIZER.encoding.decode(ids[:-1]) for ids in doc_tokens] == [
        text or "" for _, text in PAIRS
    ]
    assert not remainder.size

    index_rows = spark.read.parquet(f"{folder}/index").orderBy("sequence").collect()
    assert [row.slot for row in index_rows] == slots.tolist()
    token_to_doc = np.repeat(np.arange(len(PAIRS)), list(map(len, doc_tokens)))
    for row, doc_indices in zip(
        index_rows,
        np.split(token_to_doc, np.cumsum([row.n_tokens for row in index_rows])),
    ):
        assert row.doc_ids == [
            PAIRS[doc_index][0] for doc_index in np.unique(doc_indices)
        ]


def test_shards_have_fixed_stride_and_reads_resume_from_any_slot(spark, folder):
    shards = TokenShards.open(folder.as_uri())
    *full_sizes, last_size = (
        file.stat().st_size for file in sorted(folder.glob("*.bin"))
    )
    assert (
        set(full_sizes) == {50 * 128}
        and sum(full_sizes) + last_size == 128 * shards.n_sequences
    )
    records = [(slot, tokens.tobytes()) for slot, tokens in shards.read()]
    assert [
        (slot, tokens.tobytes()) for slot, tokens in shards.read(49, 151)
    ] == records[49:151]
    assert rows(read_shards(spark, shards, start=77)) == multiset(*records[77:])


def test_write_accepts_empty_corpus_and_rejects_existing_output(spark, tmp_path: Path):
    empty_sequences = pack_sequences(documents(spark, []), TOKENIZER)
    shards = write_shards(empty_sequences, str(tmp_path), "key")
    assert not list(shards.read()) and read_shards(spark, shards).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(empty_sequences, str(tmp_path), "other key")
