"""Convert texts to token ids using a tokenizer file, encoding each distinct word only once."""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from frostline.llm.arrays import binary, bounds_from_sizes, flatten_binary, chunk_slices

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 2**18
_WORDS_PER_LINE = 128
# Every byte that can begin a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Batch encoder that produces the same ids as the tokenizer with ``add_special_tokens=False``.

    A byte-level tokenizer always starts a new token at a space followed by non-whitespace, so texts
    are split into words there. For any other tokenizer, each text is treated as a single word.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.full(256, _splits_at_words(tokenizer, vocabulary))
        self._opens_word[_WHITESPACE_LEAD_BYTES] = False
        for token in tokenizer.get_added_tokens_decoder().values():
            self._opens_word[token.content.encode()[0]] = False

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return an iterator over the token ids of each text. Texts must be valid UTF-8.

        Larger batches benefit more from word deduplication.
        """
        data, bounds = flatten_binary(texts)
        is_boundary = self._word_starts(data, bounds)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = binary(data, word_bounds).dictionary_encode()
        text_offsets = np.searchsorted(word_bounds, bounds)
        return self._by_text(words, text_offsets, chunk_slices(texts, _CHUNK_BYTES))

    def _by_text(
        self,
        words: pa.DictionaryArray,
        text_offsets: np.ndarray,
        text_slices: Iterator[slice],
    ) -> Iterator[np.ndarray]:
        dictionary_chunks = (
            words.dictionary[rows]
            for rows in chunk_slices(words.dictionary, _CHUNK_BYTES)
        )
        ids_by_word = pa.concat_arrays(
            [pa.array([], pa.binary()), *map(self._packed_ids, dictionary_chunks)]
        )
        for text_slice in text_slices:
            offsets = text_offsets[text_slice.start : text_slice.stop + 1]
            ids, bounds = flatten_binary(
                ids_by_word.take(words.indices[offsets[0] : offsets[-1]]),
                TOKEN_ID_DTYPE,
            )
            yield from (
                ids[start:stop]
                for start, stop in pairwise(bounds[offsets - offsets[0]])
            )

    def _word_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of spaces followed, in the same value, by a byte that can start a word."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = self._opens_word[data[1:]]
        is_start[:-2] &= data[:-1] == ord(" ")
        is_start[bounds - 1] = False
        return is_start

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Encode multiple words per line, then split the ids by word using token byte lengths."""
        data, bounds = flatten_binary(words)
        is_line_break = ~self._word_starts(data, bounds)[bounds]
        is_line_break[::_WORDS_PER_LINE] = True
        lines = binary(data, bounds[is_line_break]).cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids_by_line = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(ids_by_line), TOKEN_ID_DTYPE)
        if is_line_break.all():
            return binary(ids, bounds_from_sizes(list(map(len, ids_by_line))))
        return binary(
            ids, np.searchsorted(bounds_from_sizes(self._token_bytes[ids]), bounds)
        )


def _splits_at_words(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Return whether tokens map to unmodified input bytes and never cross a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(byte in vocabulary for byte in ByteLevel.alphabet())
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )
