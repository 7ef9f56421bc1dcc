"""Byte-level BPE encoding and decoding with the ``tokenizers`` library over Arrow batches.

The column functions need no shuffle and do not affect other columns. A null text or id list is treated as empty,
and there are no special tokens: their strings are encoded as ordinary text.
"""

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from starsift.llm import batches
from starsift.session import register_pickle_by_value
from starsift.sources.files import Location

_WORDS_PER_CALL = 2048
_MAX_IDS_PER_BATCH = 250_000


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused code point from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


class Vocabulary:
    """Token bytes indexed by id. The id is also the merge rank: the merge producing the lowest id is applied first."""

    def __init__(self, tokens: Sequence[bytes]):
        if not {bytes([byte]) for byte in range(256)} <= set(tokens):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        byte_to_char = _bytes_to_unicode()
        token_to_id = {
            token.decode("latin-1").translate(byte_to_char): index
            for index, token in enumerate(tokens)
        }
        splits = (
            (token[:pos], token[pos:])
            for token in token_to_id
            for pos in range(1, len(token))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in token_to_id and right in token_to_id
        ]
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._definition = tokenizer.to_str()

    @classmethod
    def from_rank_file(cls, spark: SparkSession, location: str) -> "Vocabulary":
        """Load a file with one Base64 token and its rank per line. Executors do not need access to the file."""
        lines = map(bytes.split, Location(spark, location).read("").splitlines())
        tokens = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        if sorted(tokens) != list(range(len(tokens))):
            raise ValueError(f"the ranks in {location} do not run from 0 without gaps")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def encode(
        self, text: Column | str, offsets: bool = False, decoded: bool = False
    ) -> Column:
        """Encode text into a struct of token ``ids``, using the standard byte-level pre-tokenizer.

        ``offsets`` adds each token's ``starts`` and ``ends`` in code points; tokens that share a character
        each span the whole character. ``decoded`` adds the bytes that the ids decode to.
        """
        tokenizer_json = self._definition
        fields = ["ids: array<int>"]
        fields += ["starts: array<int>", "ends: array<int>"] if offsets else []
        fields += ["decoded: binary"] if decoded else []

        def make_encoder():
            codec = _Codec(tokenizer_json)

            def encode(texts: pa.Array) -> pa.Array:
                arrays = {"ids": codec.encode(texts)}
                if offsets:
                    arrays["starts"], arrays["ends"] = codec.offsets(
                        texts, arrays["ids"]
                    )
                if decoded:
                    arrays["decoded"] = codec.decode(arrays["ids"])
                return pa.StructArray.from_arrays(list(arrays.values()), list(arrays))

            return encode

        return batches.make_text_udf(make_encoder, f"struct<{', '.join(fields)}>")(text)

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null or unknown id decodes to U+FFFD."""
        tokenizer_json = self._definition

        def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Codec(tokenizer_json).decode, id_batches)

        register_pickle_by_value()
        return F.arrow_udf(decode, "binary")(ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Characters split across tokens are rejoined; truncated ones become U+FFFD."""
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))


class _Codec:
    """A per-task tokenizer and its lookup table of token bytes."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(_bytes_to_unicode())
        }
        token_strings = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        tokens = [
            token.translate(char_to_byte).encode("latin-1") for token in token_strings
        ]
        self._unknown = len(tokens)
        self._tokens = pa.array(
            [*tokens, "\N{REPLACEMENT CHARACTER}".encode()], pa.large_binary()
        )
        self._lengths = np.array([len(token) for token in tokens], np.int32)
        batches.release_memory()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, tokenizing each distinct word only once."""
        data, text_offsets = batches.to_byte_buffer(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = batches.to_binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        return batches.to_list_array(
            ids_per_word.values,
            ids_per_word.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = [np.zeros(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = (
                words.slice(start, _WORDS_PER_CALL)
                .cast(pa.string())
                .to_numpy(False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(ids)
        return batches.to_list_array(
            ids,
            np.searchsorted(
                batches.lengths_to_offsets(self._lengths[ids]),
                batches.to_byte_buffer(words)[1],
            ),
        )

    def offsets(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Convert token byte ranges to character ranges."""
        data, text_offsets = batches.to_byte_buffer(texts)
        char_offsets = batches.lengths_to_offsets(data & 0xC0 != 0x80)
        byte_offsets = batches.lengths_to_offsets(self._lengths[ids.values.to_numpy()])
        list_offsets = ids.offsets.to_numpy()
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(list_offsets))
        starts = char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts
        ends = char_offsets[byte_offsets[1:]] - text_starts
        return batches.to_list_array(
            starts.astype(np.int32), list_offsets
        ), batches.to_list_array(ends.astype(np.int32), list_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        counts = ids.value_lengths().fill_null(0).to_numpy()
        chunk_starts = batches.find_run_starts(
            batches.lengths_to_starts(counts) // _MAX_IDS_PER_BATCH
        )
        decoded = [pa.array([], pa.binary())]
        for start, chunk_counts in zip(
            chunk_starts, np.split(counts, chunk_starts)[1:], strict=True
        ):
            flat_ids = (
                ids.slice(start, len(chunk_counts)).flatten().fill_null(-1).to_numpy()
            )
            is_known = (flat_ids >= 0) & (flat_ids < self._unknown)
            data, byte_offsets = batches.to_byte_buffer(
                self._tokens.take(np.where(is_known, flat_ids, self._unknown))
            )
            decoded.append(
                batches.to_binary_array(
                    data, byte_offsets[batches.lengths_to_offsets(chunk_counts)]
                )
            )
        return pa.concat_arrays(decoded)


# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split texts before each space that follows a non-whitespace character.

    The pre-tokenizer pattern never matches or looks across these boundaries, so the parts can be encoded separately.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[multibyte_ends + 1] = ~np.isin(
        data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends],
        _UNICODE_SPACE_SUFFIXES,
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
