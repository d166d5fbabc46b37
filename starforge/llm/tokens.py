"""Token ids of documents, cut into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from starforge.llm import plain_words
from starforge.llm.arrays import (
    from_buffer,
    counts_to_offsets,
    concat_ranges,
    text_slices,
    to_buffer,
)
from starforge.llm.documents import valid_utf8_text

CHUNK_BYTES = 2 * 2**20
CACHE_BYTES = 96 * 2**20
_ENTRY_BYTES = 140
_WORDS_PER_CALL = 256
_MARKER = " \0 "


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in `folder`, which defaults to the environment's `TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Encodes each distinct word once, as long as `CACHE_BYTES` can hold the results.

    `encode` turns a list of words into one binary of 32-bit ids for each.
    """

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self._encode = encode
        self._known = {}
        self._bytes = 0

    def ids(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """For texts given as lists of words: all their ids, and each text's offsets in these."""
        if self._bytes > CACHE_BYTES:
            self._known, self._bytes = {}, 0
        known = self._known
        words = texts.flatten().dictionary_encode()
        distinct = np.asarray(words.dictionary).tolist()
        if new := [word for word in distinct if word not in known]:
            encoded = self._encode(new)
            known.update(zip(new, np.asarray(encoded)))
            self._bytes += sum(map(len, new)) + encoded.nbytes + _ENTRY_BYTES * len(new)
        by_word = pa.array([known[word] for word in distinct], pa.large_binary())
        data, offsets = to_buffer(by_word.take(words.indices))
        return (
            data.view("<u4"),
            offsets[counts_to_offsets(texts.value_lengths().to_numpy())] // 4,
        )


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """For each piece: `doc_id`, its number `piece`, its `start` and `length`, and its `ids`.

    A document is its text's ids and then `end_id`, so a null or empty text is that one id. Only a
    document of over `max_tokens` is cut, into full pieces and a rest. `ids` is a binary of unsigned
    little-endian 32-bit numbers. A special token's string in a text is ordinary text. Every row
    gives its own pieces, whatever its id, and other columns are ignored.

    `by_word` is several times faster, and exact for a tokenizer that drops white space and forms
    no token across it. Only the submitting machine needs the tokenizer's file.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    plain = by_word and plain_words.supports_fast_path(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = None
        for batch in batches:
            cache = cache or WordCache(_build_encoder(definition, by_word, plain))
            for rows in text_slices(batch["text"], CHUNK_BYTES):
                texts = batch["text"][rows]
                if plain:
                    texts = plain_words.detach_punctuation(texts)
                whole = pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
                ids, offsets = cache.ids(
                    pc.ascii_split_whitespace(texts) if by_word else whole
                )
                ended = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows], ended, np.diff(offsets) + 1, max_tokens
                )

    texts = docs.select(col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    columns = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(cut, columns)


def _build_encoder(
    definition: str, by_word: bool, plain: bool
) -> Callable[[list[str]], pa.Array]:
    # A task has one core, so the library must not start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids_of(text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
        )

    def one_by_one(words: list[str]) -> pa.Array:
        return pa.array([ids_of(word).tobytes() for word in words], pa.large_binary())

    def together(words: list[str]) -> pa.Array:
        """One call for many words, with a marker after each, unless a word has that id itself."""
        ids = ids_of(_MARKER.join([*words, ""]))
        markers = np.flatnonzero(ids == marker[0])
        if len(markers) != len(words):
            return one_by_one(words)
        return from_buffer(
            np.delete(ids, markers), np.append(0, markers - np.arange(len(words)))
        )

    marker = ids_of(_MARKER)
    in_full = (
        partial(_encode_in_batches, together)
        if by_word and len(marker) == 1
        else one_by_one
    )
    if not plain:
        return in_full
    by_model = partial(
        _encode_in_batches, plain_words.build_model_encoder(tokenizer, in_full)
    )
    return partial(plain_words.encode_by_kind, by_model, in_full)


def _encode_in_batches(
    encode: Callable[[list[str]], pa.Array], words: list[str]
) -> pa.Array:
    lots = (
        words[at : at + _WORDS_PER_CALL] for at in range(0, len(words), _WORDS_PER_CALL)
    )
    return pa.chunked_array(map(encode, lots), pa.large_binary()).combine_chunks()


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, n_ids: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-n_ids // max_tokens)
    owner = np.repeat(np.arange(len(n_ids)), n_pieces)
    piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    length = np.minimum(n_ids[owner] - piece * max_tokens, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owner),
            "piece": piece.astype(np.int32),
            "start": piece * max_tokens,
            "length": length,
            "ids": from_buffer(ids, counts_to_offsets(length)).cast(pa.binary()),
        }
    )
