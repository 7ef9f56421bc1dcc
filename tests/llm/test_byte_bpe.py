import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from starsift.llm.byte_bpe import Vocabulary
from starsift.llm.queries import RANK_FILE, load_multilingual_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, corpus

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def reference_encoder() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tiny():
    return Vocabulary([*(bytes([byte]) for byte in range(256)), b"ab", b" \xc3"])


def test_token_ids_match_tiktoken_and_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x1c\x85\xa0  　​'é注👍٣½_.",
        " ",
        " ",
        "  ",
        "'s",
        "'LL",
        "the",
        "2024",
        "à",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "<|endoftext|>", "a ".join(map(chr, range(0x3100)))]
    vocabulary = load_multilingual_vocabulary(spark)
    encoder = reference_encoder()
    encoded_df = corpus(spark, enumerate(texts)).select(
        "doc_id", vocabulary.encode("text", decoded=True).alias("tokens")
    )
    rows = sorted(
        encoded_df.select(
            "doc_id", "tokens.*", vocabulary.decode("tokens.ids").alias("text")
        ).collect()
    )
    assert [row.ids for row in rows] == [
        encoder.encode_ordinary(text or "") for text in texts
    ]
    assert (
        [row.text for row in rows]
        == [row.decoded.decode() for row in rows]
        == [text or "" for text in texts]
    )


def test_offsets_of_both_tokens_cover_a_split_multibyte_character(spark, tiny):
    docs_df = corpus(
        spark, [(1, "é"), (None, "ab éx"), (2, None), (1, "é")], partitions=1
    )
    assert sorted(
        row[0] for row in docs_df.select(tiny.encode("text", offsets=True)).collect()
    ) == [
        ([], [], []),
        ([0xC3, 0xA9], [0, 0], [1, 1]),
        ([0xC3, 0xA9], [0, 0], [1, 1]),
        ([256, 257, 0xA9, ord("x")], [0, 2, 3, 4], [2, 4, 4, 5]),
    ]


def test_truncated_characters_and_unknown_ids_decode_to_replacement_character(
    spark, tiny
):
    ids_df = spark.createDataFrame(
        [([257, 0xA9],), ([256, 257],), ([-1, 999, None],), (None,)], "ids array<int>"
    )
    assert [text for (text,) in ids_df.select(tiny.decode("ids")).collect()] == [
        " é",
        "ab �",
        "�" * 3,
        "",
    ]


def test_encoding_empty_input_returns_no_rows(spark, tiny):
    assert corpus(spark, []).select(tiny.encode("text")).collect() == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary([b"a"])
