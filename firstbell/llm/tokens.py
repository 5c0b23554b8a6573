"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import re
import struct
from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from firstbell.llm.batches import Columns, map_texts
from firstbell.llm.words import sizes_to_offsets, concat_ranges

MAX_SEQUENCE_TOKENS = 2048

TOKEN_ID_BYTES = 4

# Each Python worker caches the token ids of this many words, at about 150 bytes per entry.
MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_CHARS = 32

# A plain word is a sequence of Latin-1 letters with optional trailing punctuation.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(rf"(?P<letters>[{_PLAIN_LETTERS}]+)(?P<marks>[!-/:-@]*)")

_SLICE_BYTES = 2 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    end_id: int,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    and ``ids`` as little-endian unsigned 32-bit integers. Other columns are dropped. A null or empty text produces one
    piece containing only ``end_id``. Every row is tokenized, even if its id is null or duplicated.

    Set ``by_word`` for a tokenizer that splits its input into words and punctuation and discards whitespace, such as
    BPE with end-of-word suffixes. Frequent words are then cached per worker, which produces the same ids much faster.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    end_id_bytes = _packed([end_id])

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        encoder = _get_encoder(definition.value)
        texts = batch["text"].fill_null("")
        encoded = pc.binary_join_element_wise(
            encoder.by_word(texts) if by_word else encoder.whole(texts),
            end_id_bytes,
            b"",
        )
        token_counts = pc.binary_length(encoded).to_numpy() // TOKEN_ID_BYTES
        piece_counts = -(-token_counts // max_tokens)
        row_indices = np.repeat(np.arange(len(texts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[row_indices] - piece_indices * max_tokens, max_tokens
        )
        offsets = pa.py_buffer(
            (sizes_to_offsets(lengths) * TOKEN_ID_BYTES).astype(np.int32)
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(), len(row_indices), [None, offsets, encoded.buffers()[2]]
            ),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        docs.select(col("doc_id").cast("long"), "text"),
        tokenize_batch,
        schema,
        _SLICE_BYTES,
    )


class _CachingEncoder(dict):
    """Encodes texts as packed token ids. The dict itself is a cache from each word to its ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model

    def whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(list(map(self._encode, texts.to_pylist())), pa.binary())

    def by_word(self, texts: pa.Array) -> pa.Array:
        if len(self) > MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first are likely to be the most frequent.
            for word in list(
                islice(reversed(self), len(self) - MAX_CACHED_WORDS * 3 // 4)
            ):
                del self[word]
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.values.dictionary_encode()
        ids = pa.array(
            list(
                map(
                    self.__getitem__,
                    dict_encoded.dictionary.to_numpy(zero_copy_only=False),
                )
            ),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, ids.take(dict_encoded.indices)
            ),
            b"",
        )

    def __missing__(self, word: str) -> bytes:
        """Encode an uncached word. Plain words skip the normalizer and pre-tokenizer, which cost more than the model."""
        plain_match = _PLAIN_WORD.fullmatch(word)
        if not plain_match:
            ids = self._encode(word)
        elif plain_match["marks"]:
            return self[plain_match["letters"]] + self[plain_match["marks"]]
        else:
            ids = _packed(
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ]
            )
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each plain letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            map(normalizer.normalize_str, _PLAIN_LETTERS)
            if normalizer
            else _PLAIN_LETTERS
        )
        return {
            ord(letter): pre_tokenizer.pre_tokenize_str(form)[0][0]
            for letter, form in zip(_PLAIN_LETTERS, normalized)
        }

    def _encode(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return this worker's encoder, which is reused across tasks along with its word cache."""
    return _CachingEncoder(definition)
