"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from tallyline.llm import batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 20
_MAX_CACHED_WORDS = 340_000
_WORDS_PER_CALL = 256


def tokenize_and_chunk(
    docs: DataFrame,
    max_tokens: int,
    end_id: int,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into chunks of at most `max_tokens`.

    Returns `id_col`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (token ids packed as little-endian uint32). Only a document's first chunk can be shorter than `max_tokens`.
    `tokenizer_path` points to a `tokenizers` JSON file and defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    Null or empty text yields one chunk containing only `end_id`. Rows are chunked independently, even if their ids
    are null or duplicated. Other columns are dropped. No shuffle is required.
    """
    texts, tokenize_partition, schema = build_chunking_task(
        docs, max_tokens, end_id, tokenizer_path, id_col, text_col
    )
    return texts.mapInArrow(tokenize_partition, schema)


def build_chunking_task(
    docs: DataFrame,
    max_tokens: int,
    end_id: int,
    tokenizer_path: str | None,
    id_col: str,
    text_col: str,
) -> tuple[
    DataFrame,
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    StructType,
]:
    """Return the input, map function and schema of `tokenize_and_chunk`, for chaining steps in one Python worker."""
    batches.use_small_batches(docs.sparkSession)
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )
    end_id_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches.release_memory()
        encoder = Encoder(Tokenizer.from_str(tokenizer_json.value))
        for batch in record_batches:
            for row_slice in batches.slice_by_bytes(batch["text"], _SLICE_BYTES):
                token_ids = pc.binary_join_element_wise(
                    encoder.encode(batch["text"][row_slice]), end_id_bytes, b""
                )
                yield _chunk_tokens(
                    batch["id"][row_slice], token_ids, max_tokens
                ).rename_columns({"id": id_col})
        del encoder
        batches.release_memory()

    texts = docs.select(
        F.col(id_col).alias("id"), batches.text_or_empty(text_col).alias("text")
    )
    schema = f"`{id_col}` {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return texts, tokenize_partition, StructType.fromDDL(schema)


def _chunk_tokens(
    doc_ids: pa.Array, token_ids: pa.Array, max_tokens: int
) -> pa.RecordBatch:
    data, offsets = batches.flatten_bytes(token_ids)
    token_counts = np.diff(offsets) // ID_TYPE.itemsize
    doc_idx, chunk_idx = batches.positions_in_runs(-(-token_counts // max_tokens))
    ends = (token_counts[doc_idx] - 1) % max_tokens + 1 + chunk_idx * max_tokens
    lengths = np.minimum(ends, max_tokens)
    chunks = batches.unflatten_bytes(
        data, batches.lengths_to_offsets(lengths) * ID_TYPE.itemsize
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_idx),
        chunk_idx.astype(np.int32),
        ends - lengths,
        lengths,
        chunks,
    ]
    return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])


class Encoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    A byte-level tokenizer always starts a new token at a space followed by a visible character. Texts are split into
    words at those boundaries, and each word's token ids are cached. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._tokenizer = tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                t.content.isascii()
                and " " not in t.content
                and not (t.lstrip or t.rstrip)
                for t in added_tokens
            )
        )
        self._known: dict[bytes, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into one binary value."""
        if not self._by_word:
            return pa.array(
                [self._ids([text]).tobytes() for text in texts.to_pylist()], pa.binary()
            )
        data, offsets = batches.flatten_bytes(texts)
        # No whitespace character has a UTF-8 lead byte in the range C3 to DF.
        is_visible = ((data > batches.SPACE) & (data < 0x7F)) | (
            (data >= 0xC3) & (data <= 0xDF)
        )
        is_visible[offsets[offsets < len(data)]] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == batches.SPACE) & is_visible[1:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = batches.unflatten_bytes(data, boundaries)
        first_word_idx = np.searchsorted(boundaries, offsets)

        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        for word in words.take(first_word_idx[first_word_idx < len(words)]).to_pylist():
            if word not in self._known:
                self._known[word] = self._ids([word.decode()]).tobytes()
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in unique_words if word not in self._known])
        token_ids = pa.array(
            [self._known[word] for word in unique_words], pa.binary()
        ).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(first_word_idx, token_ids), b"")

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize and cache words that each start at a token boundary.

        Concatenating such words preserves their tokens and requires far fewer tokenizer calls.
        """
        texts = [
            b"".join(words[i : i + _WORDS_PER_CALL]).decode()
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        token_ids = self._ids(texts)
        word_offsets = batches.lengths_to_offsets(
            np.fromiter(map(len, words), np.int64)
        )
        first_token_idx = np.searchsorted(
            batches.lengths_to_offsets(self._token_bytes[token_ids]), word_offsets
        )
        encoded_words = batches.unflatten_bytes(
            token_ids.view(np.uint8), first_token_idx * ID_TYPE.itemsize
        )
        self._known.update(
            zip(words, encoded_words.to_numpy(zero_copy_only=False), strict=True)
        )

    def _ids(self, texts: list[str]) -> np.ndarray:
        # Encode one text per call so the library does not use more than this task's core.
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
