import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import lit

from tapstand.llm import bpe, jobs
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, sample
from tests.support import table, values

# Pre-tokenization regex, in the format tiktoken expects.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def ranks_path(name=bpe.DEFAULT_RANKS):
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(path):
    pairs = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def make_random_texts(n):
    rng = random.Random(3)
    fragments = [*"   \n\n\t\r'!1aZé日🚰  ᠎\x1c\x85", "'s", "'ll", "the", "123", "..."]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(n)]


def numbered(spark, texts):
    return table(spark, "id int, text string", *enumerate(texts))


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


@pytest.mark.parametrize("name", [bpe.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *make_random_texts(4000),
        "ab" * 5000,
        generate_text("ou", 9000) * 80,
    ]
    bpe_tokenizer = bpe.load_tokenizer(ranks_path(name))
    actual = bpe.decode(
        bpe.encode(numbered(spark, texts), bpe_tokenizer, offsets=False), bpe_tokenizer
    ).toArrow()
    actual = actual.sort_by("id").to_pydict()
    texts = [text or "" for text in texts]
    assert actual["token_ids"] == list(
        map(load_reference_encoder(ranks_path(name)), texts)
    )
    assert actual["decoded_text"] == texts
    assert actual["decoded_bytes"] == [text.encode() for text in texts]


def test_offsets_match_full_text_encoding(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, *make_random_texts(500)]
    for row in bpe.encode(numbered(spark, texts), tokenizer).collect():
        expected = tokenizer.encode(row.text or "").offsets
        assert list(zip(row.token_starts, row.token_ends)) == expected


def test_windows_split_mid_character_can_be_reassembled(spark, tokenizer):
    text = "tap 🚰 日本語 é"
    ids = tokenizer.encode(text).ids
    windows = [
        window
        for split_at in range(len(ids))
        for window in (ids[:split_at], ids[split_at:])
    ]
    tokens_df = table(spark, "id int, token_ids array<int>", *enumerate(windows))
    actual = bpe.decode(tokens_df, tokenizer).orderBy("id").collect()
    assert any(row.split_tail for row in actual)
    for left, right in zip(actual[::2], actual[1::2]):
        boundary_char = (left.split_tail + right.split_head).decode()
        assert left.decoded_text + boundary_char + right.decoded_text == text


def test_replaces_null_ids_unknown_ids_and_invalid_utf8(spark, tokenizer):
    tokens_df = table(
        spark, "id int, token_ids array<int>", (1, None), (2, [64, None, -1, 10**6, 65])
    )
    assert values(bpe.decode(tokens_df, tokenizer), "decoded_text") == ["", "a���b"]
    # Deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, tokenizer), tokenizer).first().decoded_text
        == "a�b"
    )


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_handles_empty_input_and_column_name_collisions(spark, tokenizer, texts):
    df = numbered(spark, texts).withColumns(
        {"token_ids": lit(1), "decoded_text": lit(2)}
    )
    actual = bpe.decode(bpe.encode(df, tokenizer), tokenizer).collect()
    assert [(row.token_ids, row.decoded_text) for row in actual] == [([], "")] * len(
        texts
    )


def test_round_trip_job_hashes_every_document(spark, small_dir):
    encode = load_reference_encoder(ranks_path())
    expected = []
    for doc_id, text in sample(small_dir, "documents")[["doc_id", "text"]].values:
        serialized_ids = " ".join(map(str, ids := encode(text)))
        digests = [
            sha256(content.encode()).hexdigest() for content in (serialized_ids, text)
        ]
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert sorted(jobs.token_round_trip(spark, small_dir).collect()) == sorted(expected)
