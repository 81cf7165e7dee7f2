"""Byte-level BPE encoding and decoding, using an in-process DuckDB database per partition.

Each task splits a batch of texts into words and explodes the distinct words into one row per byte.
A recursive query joins these rows with the merge table and merges each word's leftmost
lowest-rank pair until no mergeable pair remains. Decoding joins token ids with the vocabulary and
concatenates their bytes in order. Neither operation requires a shuffle.
"""

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from heliofit.llm.batches import (
    OTHER,
    SPACE,
    as_bytes,
    as_characters,
    character_classes,
    chunks,
    lengths_to_offsets,
    owners,
    places,
    chunk_slices,
)
from heliofit.llm.frames import text_or_empty, with_struct_fields
from heliofit.sources.files import join, read_bytes

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Merges never cross this pattern's match boundaries. split_words finds them without a regex engine.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Target number of input rows per DuckDB query, to bound memory usage.
ROWS_PER_QUERY = 1 << 18
# One merge per step is quadratic in word length, so longer words use _MERGE_ALL_LOWEST_PAIRS_SQL.
LONG_WORD_BYTES = 48

_MERGE_UNTIL_FIXPOINT_SQL = """
    WITH RECURSIVE tokens(word, place, id, next_id, settled) AS (
        SELECT word, place, id, next_id, false FROM word_bytes
        UNION ALL ({step})
    )
    SELECT word, id FROM tokens WHERE settled ORDER BY word, place
"""

# The merged token replaces the right token of the selected pair. Its id is the pair's rank.
_MERGE_LEFTMOST_PAIR_SQL = """
    WITH lowest AS (
        SELECT word, min((rank::BIGINT << 32) + place) AS pair
        FROM tokens JOIN merges USING (id, next_id)
        GROUP BY word
    ), chosen AS (
        SELECT word, (pair >> 32)::INT AS merged, (pair & 4294967295)::INT AS spot FROM lowest
    )
    SELECT word, if(place > spot, place - 1, place), if(place = spot + 1, merged, id),
           if(place = spot - 1, merged, next_id), spot IS NULL
    FROM tokens LEFT JOIN chosen USING (word)
    WHERE NOT settled AND place IS DISTINCT FROM spot
"""

# A merge only creates higher-rank pairs, so the other occurrences of the lowest-rank pair would be
# merged next, left to right. Merge them all in one step, taking every second one if they overlap.
_MERGE_ALL_LOWEST_PAIRS_SQL = """
    WITH pairs AS (
        SELECT word, place, rank FROM tokens JOIN merges USING (id, next_id)
    ), lowest AS (
        SELECT *, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run
        FROM pairs SEMI JOIN (SELECT word, min(rank) AS rank FROM pairs GROUP BY word)
        USING (word, rank)
    ), chosen AS (
        SELECT word, place AS spot, rank AS merged FROM lowest
        QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY place) % 2 = 1
    ), contracted AS (
        SELECT t.word, place, coalesce(opens.merged, id) AS id
        FROM tokens t
        LEFT JOIN chosen opens ON opens.word = t.word AND opens.spot = place
        ANTI JOIN chosen closes ON closes.word = t.word AND closes.spot = place - 1
        WHERE NOT settled
    )
    SELECT word, (row_number() OVER in_order - 1)::INT, id, lead(id, 1, -1) OVER in_order,
           word NOT IN (SELECT word FROM chosen)
    FROM contracted WINDOW in_order AS (PARTITION BY word ORDER BY place)
"""

_DECODE_SQL = """
    SELECT text_no, unhex(string_agg(digits, '' ORDER BY place)) AS bytes, count(*) AS n_known
    FROM text_ids JOIN vocabulary USING (id)
    GROUP BY text_no
"""


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables. Their size depends on the rank file, not on the corpus.

    Attributes:
        tokens: each token's ``id`` and its hex-encoded bytes (``digits``).
        merges: each token pair (``id``, ``next_id``) and the ``rank`` of the merged token.
        byte_ids: the token id of each single byte.
        joinable: for each byte pair, whether it occurs within any token.
    """

    tokens: pa.Table
    merges: pa.Table
    byte_ids: np.ndarray
    joinable: np.ndarray


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a ``.tiktoken`` rank file, by default ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``.

    As in any trained BPE vocabulary, every byte must be a token, and every longer token must be
    the merge of two lower-rank tokens. Raises ``ValueError`` otherwise.
    """
    path = path or join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    entries = (line.split() for line in read_bytes(spark, path).splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
    valid_merge_ranks = {
        rank for left, right, rank in merges if max(left, right) < rank
    }
    if None in byte_ids or len(valid_merge_ranks) < sum(
        len(token) > 1 for token in ranks
    ):
        raise ValueError(f"{path} doesn't hold the ranks of a byte-level BPE")

    joinable = np.zeros((256, 256), bool)
    for pair in {pair for token in ranks for pair in zip(token, token[1:])}:
        joinable[pair] = True
    ids = pa.array(ranks.values(), pa.int32())
    return Vocabulary(
        pa.table({"id": ids, "digits": [token.hex() for token in ranks]}),
        pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T), ["id", "next_id", "rank"]
        ),
        np.array(byte_ids, np.int32),
        joinable,
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, the bytes ``decoded`` from it.

    Null or empty text produces no tokens. Special tokens are encoded as ordinary text, and invalid
    UTF-8 is replaced with U+FFFD. Rows are encoded independently, so document ids, duplicate rows
    and other columns have no effect. Texts and words are never truncated. Output columns overwrite
    input columns of the same name, and empty input produces empty output.
    """
    classes = character_classes()

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect(vocabulary) as conn:
            for texts in batches:
                for ids in _encode_batch(conn, vocabulary, classes, texts):
                    fields = {"token_ids": ids}
                    if round_trip:
                        fields["decoded"] = _decode_lists(conn, ids)
                    yield pa.StructArray.from_arrays(fields.values(), list(fields))

    schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    return with_struct_fields(
        docs, arrow_udf(encode_partition, schema)(make_valid_utf8(text_or_empty()))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """

    def decode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect(vocabulary) as conn:
            for ids in batches:
                for chunk in chunk_slices(ids.offsets.to_numpy(), ROWS_PER_QUERY):
                    yield _decode_lists(conn, ids[chunk])

    return df.withColumn("decoded", arrow_udf(decode_partition, "binary")("token_ids"))


def split_words(texts: pa.Array, classes: np.ndarray) -> np.ndarray:
    """Return the byte offset of each ``SPLIT_PATTERN`` match, followed by the final end offset."""
    _, byte_offsets, code_points, offsets = as_characters(texts)
    char_classes = classes[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True

    # A word is a run of one character class. The last whitespace character before a word is split
    # from its run, and becomes that word's prefix if it is a space (U+0020).
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    precedes_word = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))
    is_start[:-2] |= precedes_word

    apostrophes = np.flatnonzero(
        is_start[:-1] & (char_classes == OTHER) & (code_points == ord("'"))
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[code_points[matches + i] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return byte_offsets[is_start]


def _connect(vocabulary: Vocabulary) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    conn.from_arrow(vocabulary.tokens).create("vocabulary")
    conn.from_arrow(vocabulary.merges).create("merges")
    return conn


def _encode_batch(
    conn: duckdb.DuckDBPyConnection,
    vocabulary: Vocabulary,
    classes: np.ndarray,
    texts: pa.Array,
) -> Iterator[pa.ListArray]:
    """Yield token ids for each chunk of texts, encoding each distinct word only once."""
    words, text_offsets = zip(
        *(_pretokenize(chunk, vocabulary, classes) for chunk in chunks(texts))
    )
    encoded = pc.dictionary_encode(pa.chunked_array(words))
    distinct_words = (
        encoded.chunk(0).dictionary if len(encoded) else pa.array([], pa.large_binary())
    )
    ids_by_word = _merge_words(conn, vocabulary, distinct_words)
    indices = pa.chunked_array([chunk.indices for chunk in encoded.chunks], pa.int32())
    for offsets in text_offsets:
        chunk_indices = indices[: offsets[-1]]
        indices = indices[offsets[-1] :]
        ids = ids_by_word.take(chunk_indices.combine_chunks())
        yield pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def _pretokenize(
    texts: pa.Array, vocabulary: Vocabulary, classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the words with their per-text offsets.

    Words are also split between any two bytes that no token can span.
    """
    data, offsets = as_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[split_words(texts, classes)] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, offsets)


def _merge_words(
    conn: duckdb.DuckDBPyConnection, vocabulary: Vocabulary, words: pa.Array
) -> pa.ListArray:
    is_long = pc.binary_length(words).to_numpy() > LONG_WORD_BYTES
    merged = [pa.array([], pa.list_(pa.int32()))]
    for mask, step_sql in (
        (~is_long, _MERGE_LEFTMOST_PAIR_SQL),
        (is_long, _MERGE_ALL_LOWEST_PAIRS_SQL),
    ):
        selected_words = words.filter(mask)
        for chunk in chunk_slices(as_bytes(selected_words)[1], ROWS_PER_QUERY):
            conn.register(
                "word_bytes", _to_byte_token_rows(selected_words[chunk], vocabulary)
            )
            tokens = conn.execute(
                _MERGE_UNTIL_FIXPOINT_SQL.format(step=step_sql)
            ).fetchnumpy()
            offsets = lengths_to_offsets(np.bincount(tokens["word"]))
            merged.append(pa.ListArray.from_arrays(offsets, tokens["id"]))
    return pa.concat_arrays(merged).take(np.argsort(np.argsort(is_long, kind="stable")))


def _to_byte_token_rows(words: pa.Array, vocabulary: Vocabulary) -> pa.Table:
    data, offsets = as_bytes(words)
    ids = vocabulary.byte_ids[data]
    next_ids = np.roll(ids, -1)
    next_ids[offsets[1:] - 1] = -1
    columns = [
        owners(offsets).astype(np.int32),
        places(offsets).astype(np.int32),
        ids,
        next_ids,
    ]
    return pa.table(columns, ["word", "place", "id", "next_id"])


def _decode_lists(conn: duckdb.DuckDBPyConnection, ids: pa.ListArray) -> pa.Array:
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    offsets = lengths_to_offsets(lengths)
    columns = [
        owners(offsets).astype(np.int32),
        places(offsets).astype(np.int32),
        ids.flatten(),
    ]
    conn.register("text_ids", pa.table(columns, ["text_no", "place", "id"]))
    decoded = [None if length else b"" for length in lengths]
    for text_index, content, n_known in conn.execute(_DECODE_SQL).fetchall():
        if n_known == lengths[text_index]:
            decoded[text_index] = content
    return pa.array(decoded, pa.binary())
