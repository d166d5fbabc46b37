"""Byte-level BPE implemented as recursive SQL, run by each task in its own in-process DuckDB.

Each byte of a word starts as a (token, position) row. The rows are joined to the merge table and
each word merges its leftmost lowest-rank pair, repeating until no mergeable pair remains.
Decoding is an ordered aggregation of token bytes. Token ids match tiktoken's output.
"""

import base64
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from starforge.llm.arrays import from_buffer, slice_by_size, text_chunks, to_buffer
from starforge.llm.documents import valid_utf8_text
from starforge.llm.tokens import WordCache

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_BYTES = 2**20
LONG_WORD_BYTES = 64
_ROW_BATCH_SIZE = 2**17

# Each row holds the token at bytes [start, stop) and the next token. The right row of a pair
# becomes the merged token, since it already has the correct `following` value.
MERGE_LEFTMOST_PAIRS_SQL = """
WITH RECURSIVE state(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM letters
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank) AS merged,
                   arg_min(start, (rank::BIGINT << 32) + start) AS head,
                   arg_min(stop, (rank::BIGINT << 32) + start) AS joint
            FROM state JOIN merges USING (token, following)
            GROUP BY word
        )
        SELECT word, if(start = joint, head, start), stop, if(start = joint, merged, token),
               if(stop = head, merged, following), merged IS NULL
        FROM state LEFT JOIN best USING (word)
        WHERE NOT done AND start IS DISTINCT FROM head
    )
)
SELECT start, token FROM state WHERE done
"""

# Merging one pair per iteration is quadratic in word length. If no merge produces a lower rank,
# the other occurrences of the leftmost pair would be merged next anyway, so they are merged in the
# same iteration. In a run of overlapping pairs, such as "aaaa", every other pair is merged.
MERGE_PAIRS_WITH_REPEATS_SQL = """
WITH RECURSIVE state(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT word, start, stop, token, rank, min(rank) OVER (PARTITION BY word) AS merged
            FROM state LEFT JOIN merges USING (token, following)
            WHERE NOT done
        ), runs AS (
            SELECT *, lead(stop) OVER along AS pair_stop,
                   coalesce(max(if(rank = merged, NULL, stop)) OVER before,
                            min(start) OVER along) AS run_start
            FROM pairs
            WINDOW along AS (PARTITION BY word ORDER BY start),
                   before AS (along ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ), kept AS (
            SELECT word, start, if(rank = merged, pair_stop, stop) AS stop,
                   if(rank = merged, merged, token) AS token, merged
            FROM runs
            QUALIFY row_number() OVER (PARTITION BY word, run_start ORDER BY start) % 2 = 1
        )
        SELECT word, start, stop, token, lead(token) OVER (PARTITION BY word ORDER BY start),
               merged IS NULL
        FROM kept
    )
)
SELECT start, token FROM state WHERE done
"""

SINGLE_TOKEN_WORDS_SQL = "SELECT number, token FROM words JOIN vocabulary USING (bytes)"

CONCAT_TOKEN_BYTES_SQL = """
SELECT owner, unhex(array_to_string(list(digits ORDER BY place), '')) AS bytes
FROM ids JOIN vocabulary USING (token)
GROUP BY owner
"""


class Vocabulary(NamedTuple):
    """BPE lookup tables. `tokens` maps each `token` to its `bytes`. `merges` maps each
    (`token`, `following`) pair to the merged token's `rank`, which is also its id."""

    tokens: pa.Table
    merges: pa.Table


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(line[0]): int(line[1]) for line in lines if line}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single bytes.")
    merges = [
        (ranks[pair[0]], ranks[pair[1]], rank)
        for token, rank in ranks.items()
        if (pair := _find_final_merge(token, ranks))
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return Vocabulary(
        pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}),
        pa.table(list(columns), ["token", "following", "rank"]),
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add an `ids` column by encoding each match of `pattern` separately, without special tokens.

    Null or empty text yields an empty array. Rows are encoded independently, so document ids and
    duplicates have no effect. Empty input returns no rows. An existing `ids` column is replaced.
    """

    @arrow_udf("array<int>")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pretokenize = regex.compile(pattern).findall
        with _connect(vocabulary) as database:
            cache = WordCache(_WordEncoder(database, vocabulary))
            for texts in text_chunks(batches, CHUNK_BYTES):
                words = pa.array(
                    map(pretokenize, texts.to_pylist()), pa.list_(pa.string())
                )
                ids, offsets = cache.ids(words)
                yield pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    return docs.withColumn("ids", to_ids(valid_utf8_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into a binary `decoded` column.

    Null arrays, null ids and out-of-vocabulary ids decode to empty bytes.
    """

    @arrow_udf("binary")
    def to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect(vocabulary) as database:
            for batch in batches:
                lengths = batch.value_lengths().fill_null(0).to_numpy()
                for row_slice in slice_by_size(lengths + 1, _ROW_BATCH_SIZE):
                    yield _decode(database, batch[row_slice])

    return df.withColumn("decoded", to_bytes(col("ids").cast("array<int>")))


def _find_final_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes] | None:
    """Return the pair that merges into `token`, or None if no merge sequence produces it.

    The pair is the same in every word, since merges within a token don't depend on its context.
    """
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    while len(parts) > 2:
        pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
        _, pos = min(
            ((ranks[pair], i) for i, pair in pairs if pair in ranks), default=(0, None)
        )
        if pos is None:
            return None
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts if len(parts) == 2 else None


def _connect(vocabulary: Vocabulary) -> duckdb.DuckDBPyConnection:
    database = duckdb.connect(config={"threads": 1})
    database.from_arrow(vocabulary.tokens).project("*, hex(bytes) AS digits").create(
        "vocabulary"
    )
    database.from_arrow(vocabulary.merges).create("merges")
    return database


def _query(
    database: duckdb.DuckDBPyConnection, sql: str, **tables: pa.Table
) -> pa.Table:
    for name, table in tables.items():
        database.register(name, table)
    return pa.table(database.sql(sql))


def _decode(database: duckdb.DuckDBPyConnection, batch: pa.ListArray) -> pa.Array:
    row_idx = np.repeat(
        np.arange(len(batch), dtype=np.int32), batch.value_lengths().fill_null(0)
    )
    positions = np.arange(len(row_idx), dtype=np.int32)
    ids = pa.table({"owner": row_idx, "place": positions, "token": batch.flatten()})
    decoded = _query(database, CONCAT_TOKEN_BYTES_SQL, ids=ids)
    decoded_idx = pc.index_in(np.arange(len(batch), dtype=np.int32), decoded["owner"])
    return (
        decoded["bytes"]
        .cast(pa.binary())
        .take(decoded_idx)
        .fill_null(b"")
        .combine_chunks()
    )


class _WordEncoder:
    """Encodes words by merging (token, position) rows and packing each word's ids as binary."""

    def __init__(self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self._query = partial(_query, database)
        data, offsets = to_buffer(vocabulary.tokens["bytes"].combine_chunks())
        is_byte = np.diff(offsets) == 1
        self._token_of_byte = np.zeros(256, np.int32)
        self._token_of_byte[data[offsets[:-1][is_byte]]] = vocabulary.tokens[
            "token"
        ].filter(is_byte)
        inner_idx = np.setdiff1d(np.arange(len(data)), offsets, assume_unique=True)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[data[inner_idx - 1], data[inner_idx]] = True
        left, right, merged = (
            column.to_numpy() for column in vocabulary.merges.columns
        )
        self._ranks_only_rise = bool((merged > np.maximum(left, right)).all())

    def __call__(self, words: list[str]) -> pa.Array:
        chunks = text_chunks([pa.array(words, pa.large_string())], CHUNK_BYTES)
        return pa.concat_arrays(list(map(self._encode, chunks)))

    def _encode(self, words: pa.Array) -> pa.Array:
        data, offsets = to_buffer(words)
        token_by_offset = np.full(len(data), -1, np.int32)
        indexed = pa.table(
            {"number": np.arange(len(words)), "bytes": from_buffer(data, offsets)}
        )
        hits, tokens = map(
            np.asarray, self._query(SINGLE_TOKEN_WORDS_SQL, words=indexed).columns
        )
        token_by_offset[offsets[hits]] = tokens
        pending = np.repeat(~np.isin(np.arange(len(words)), hits), np.diff(offsets))

        # Split words between bytes that are never adjacent in a token, as no merge can span them.
        is_word_end = np.append(~self._joinable[data[:-1], data[1:]], True)[: len(data)]
        is_word_end[offsets[offsets > 0] - 1] = True
        word_idx = (np.cumsum(is_word_end) - is_word_end).astype(np.int32)
        tokens = self._token_of_byte[data]
        byte_table = pa.table(
            {
                "word": word_idx,
                "start": np.arange(len(data), dtype=np.int32),
                "token": tokens,
                "following": pa.array(np.roll(tokens, -1), mask=is_word_end),
            }
        )
        merge_repeats = (np.bincount(word_idx) > LONG_WORD_BYTES)[
            word_idx
        ] & self._ranks_only_rise
        for sql, mask in (
            (MERGE_LEFTMOST_PAIRS_SQL, pending & ~merge_repeats),
            (MERGE_PAIRS_WITH_REPEATS_SQL, pending & merge_repeats),
        ):
            if mask.any():
                merged = self._query(sql, letters=byte_table.filter(mask))
                token_by_offset[merged["start"].to_numpy()] = merged["token"].to_numpy()
        starts = np.flatnonzero(token_by_offset >= 0)
        return from_buffer(token_by_offset[starts], np.searchsorted(starts, offsets))
