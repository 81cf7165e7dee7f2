"""Test the recursive SQL BPE tokenizer against tiktoken and with round trips."""

import base64
import os
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from heliofit.llm.batches import character_classes
from heliofit.llm.byte_bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    decode,
    encode,
    load_vocabulary,
    split_words,
)
from heliofit.sources.tables import create_local_df
from tests.llm.corpus import documents, generate_text, add_conflicting_columns

TRICKY_CHARACTERS = "''  \n\tstrevmldS1½é中!  \x1c\x85́\U0001f600"


def get_ranks_path(name=DEFAULT_RANKS):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tiktoken_encoding(name=DEFAULT_RANKS):
    entries = map(bytes.split, get_ranks_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.text(TRICKY_CHARACTERS, max_size=12), min_size=1, max_size=4))
def test_split_words_matches_split_pattern(texts):
    content = "".join(texts).encode()
    offsets = split_words(pa.array(texts), character_classes())
    expected = [word for text in texts for word in regex.findall(SPLIT_PATTERN, text)]
    assert [content[start:end].decode() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encode_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(0)
    unicode_chars = [
        chr(code_point)
        for code_point in range(0x32000)
        if not 0xD800 <= code_point < 0xE000
    ]
    alphabets = [
        TRICKY_CHARACTERS,
        "acgt",
        "0123456789",
        "ab",
        "=-",
        "的一是不了",
        unicode_chars,
    ]
    texts = [
        None,
        "",
        "it's <|endoftext|> I'LL",
        generate_text(0, 60_000),
        " " + "a" * 100_001,
        "\n" * 333,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (7, 48, 600)
    ]
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2]).coalesce(2)
    )

    rows = encode(
        docs, load_vocabulary(spark, str(get_ranks_path(name))), round_trip=True
    ).collect()

    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.token_ids == tiktoken_encoding(name).encode_ordinary(row.text or "")
        assert (row.decoded, row.found) == ((row.text or "").encode(), "given")


def test_encode_handles_all_null_batch_and_invalid_utf8(spark, vocabulary):
    assert encode(documents(spark, [(1, None)]), vocabulary).first().token_ids == []
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        encode(invalid_df, vocabulary, round_trip=True).first().decoded
        == "a�b".encode()
    )


def test_decode_returns_bytes_or_null_for_unknown_ids(spark, vocabulary):
    partial_char_id = tiktoken_encoding().encode_single_token(b"\xc3")
    token_id_lists = [[15496, 995], [partial_char_id], [], None, [1, 60_000], [None, 1]]
    tokens_df = create_local_df(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in decode(tokens_df, vocabulary).collect()]
    assert decoded == [b"Hello world", b"\xc3", b"", b"", None, None]


def test_load_vocabulary_rejects_missing_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 1\nYWI= 2\n")
    with pytest.raises(ValueError, match="byte-level BPE"):
        load_vocabulary(spark, str(tmp_path / "ranks"))
