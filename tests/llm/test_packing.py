"""Test token chunks against the reference tokenizer, and packing against its invariants and global best-fit packing."""

import os
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyline.llm import packing, queries, tokens
from tests.llm import corpora
from tests.support import assert_rows_equal, collect_rows


def load(name=tokens.DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return load(request.param), tokens.Encoder(load(request.param))


def get_sequence_lengths(placements, capacity):
    """Return each sequence's length, asserting that its `(sequence_id, offset, length)` rows are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def pack_best_fit_reference(sizes, capacity):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (bin_load for bin_load in bin_loads if bin_load + size <= capacity),
            default=0,
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    return bin_loads


TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "\x1c",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "ж",
    "語",
    "😀",
    "7",
    ".",
    "<|endoftext|>",
]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    tokenizer, encoder = encoders
    actual = [
        np.frombuffer(ids, tokens.ID_TYPE).tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_every_chunk_matches_reference_token_ids_and_is_packed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tokenizer = load()
    expected = []
    for doc_id, text in corpora.read(data_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    actual = collect_rows(queries.packed_sequences(spark, data_dir))
    assert_rows_equal([row[:5] for row in actual], expected)
    sequence_lengths = get_sequence_lengths(
        [
            (sequence_id, offset, length)
            for _, _, _, length, _, sequence_id, offset in actual
        ],
        1024,
    )
    assert len(sequence_lengths) <= len(
        pack_best_fit_reference([row[3] for row in expected], 1024)
    )


def test_best_fit_decreasing_matches_reference():
    sizes = Random(2).choices(range(1, 101), k=500)
    assert sorted(packing.best_fit_decreasing(np.array(sizes), 100)[2]) == sorted(
        pack_best_fit_reference(sizes, 100)
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_tree_merge_combines_underfilled_bins_across_partitions(
    spark, settings, broadcast_limit
):
    items_df = spark.range(54, numPartitions=27).selectExpr(
        "id", "2 + id % 3 AS length"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        packed_rows = collect_rows(
            packing.pack(items_df, 110, fan_in=3).select(
                "sequence_id", "offset", "length", "id"
            )
        )
    assert sorted(row[3] for row in packed_rows) == list(range(54))
    # Each partition holds about 6 tokens and the next two tree levels 18 and 54. Only the root can merge two bins of 54.
    assert sorted(get_sequence_lengths([row[:3] for row in packed_rows], 110)) == [
        54,
        108,
    ]


def test_sequence_count_is_near_lower_bound_with_many_partitions(spark):
    items_df = spark.range(20_000, numPartitions=8).selectExpr(
        "pmod(hash(id), 700) + 1 AS length"
    )
    sequence_lengths = get_sequence_lengths(
        collect_rows(
            packing.pack(items_df, 1024, open_bins=4).select(
                "sequence_id", "offset", "length"
            )
        ),
        1024,
    )
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 1024


def test_invalid_lengths_get_null_offsets_and_other_columns_are_preserved(frame):
    items_df = frame(
        "length int, offset string, bin string",
        [(size, "old", "mine") for size in (None, 0, -3, 11, 10, 5, 5)],
    )
    packed_rows = collect_rows(
        packing.pack(items_df, 10).select("length", "offset", "bin")
    )
    assert_rows_equal(
        packed_rows,
        [
            (size, offset, "mine")
            for size, offset in [
                (None, None),
                (0, None),
                (-3, None),
                (11, None),
                (10, 0),
                (5, 0),
                (5, 5),
            ]
        ],
    )


def test_assembled_sequences_decode_to_original_documents(frame):
    texts = [corpora.generate_text(Random(n), n, "bb") for n in range(12)]
    docs_df = frame("doc_id int, text string", enumerate(texts))
    chunks_by_doc = defaultdict(dict)
    packed_df = packing.pack_documents(docs_df, 16, end_id=50256)
    assert_rows_equal(
        packed_df,
        collect_rows(
            packing.pack(tokens.tokenize_and_chunk(docs_df, 16, end_id=50256), 16)
        ),
    )
    for _, ids, layout in collect_rows(packing.assemble_sequences(packed_df)):
        for chunk in layout:
            chunks_by_doc[chunk["doc_id"]][chunk["piece"]] = np.frombuffer(ids, "<u4")[
                chunk["offset"] :
            ][: chunk["length"]]
    doc_tokens = [
        np.concatenate(
            [chunks_by_doc[doc_id][i] for i in sorted(chunks_by_doc[doc_id])]
        ).tolist()
        for doc_id in range(12)
    ]
    assert load().decode_batch(doc_tokens, skip_special_tokens=False) == [
        f"{text}<|endoftext|>" for text in texts
    ]
