"""Task-level tokenization helpers: encode text chunks and merge their encodings exactly."""

import unicodedata
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from personmonth.llm.text_arrays import lengths_to_offsets

TOKEN_IDS_TYPE = pa.list_(pa.int32())

INITIAL_WINDOW_RADIUS = 256
MIN_MATCHING_TOKENS = 24
MAX_REMEMBERED_WORDS = 600_000

_WORDS_PER_BATCH = 1024
_WHITE_SPACE = " \t\n\v\f\r"


class Codec:
    """Tokenizer wrapper for Arrow arrays, with no truncation, padding or added special tokens.

    ``definition`` is the content of a tokenizer file. It is loaded lazily on first use.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], TOKEN_IDS_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        """Whether whitespace is only a delimiter, so words can be encoded independently."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        expected_ids = [*self.encode("It"), *self.encode("is."), *self.encode("1")]
        return not any(
            set(token.content) & set(_WHITE_SPACE) for token in added_tokens
        ) and all(
            self.encode(f"{sep}It{sep}is.{sep * 2}1{sep}").tolist() == expected_ids
            for sep in _WHITE_SPACE
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        max_id = max(self._tokenizer.get_vocab().values())
        return pa.array(
            map(self._tokenizer.id_to_token, range(max_id + 1)), pa.string()
        )

    def encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, encoding distinct words once if they are independent."""
        if not self._drops_white_space:
            return pa.array(map(self.encode, texts.to_pylist()), TOKEN_IDS_TYPE)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids_by_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _encode_words(self, distinct_words: pa.Array) -> pa.ListArray:
        # Frequent words are cached early, so evict the newer half of the cache.
        if len(self._words) > MAX_REMEMBERED_WORDS:
            retained = slice(MAX_REMEMBERED_WORDS // 2)
            self._words, self._word_ids = (
                self._words[retained],
                self._word_ids[retained],
            )
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = map(
            self._encode_apart, batched(new_words.to_pylist(), _WORDS_PER_BATCH)
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(cache_indices)

    def _encode_apart(self, words: Sequence[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            list(words), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text, keeping special tokens and skipping null or unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        in_vocab[in_vocab] = self._tokens.is_valid().to_numpy(zero_copy_only=False)[
            flat_ids[in_vocab]
        ]
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        if self._tokenizer.decoder is None:
            tokens = pa.ListArray.from_arrays(
                offsets, self._tokens.take(flat_ids[in_vocab])
            )
            return pc.binary_join(tokens, " ")
        id_lists = pa.ListArray.from_arrays(offsets, flat_ids[in_vocab]).to_pylist()
        texts = [
            self._tokenizer.decode(id_list, skip_special_tokens=False)
            for id_list in id_lists
        ]
        return pa.array(texts, pa.string())


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve text into chunks of at most ``leaf_chars``, ignoring word boundaries."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return bisect_text(text[:middle], leaf_chars) + bisect_text(
        text[middle:], leaf_chars
    )


def merge_encodings(
    texts: Sequence[str], ids: Sequence[np.ndarray], encode: Callable[[str], np.ndarray]
) -> tuple[str, np.ndarray]:
    """Recursively merge independently encoded chunks into the full text and its token ids.

    A BPE encoding is the unique one in which every pair of adjacent tokens re-encodes to itself
    (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so two encodings can be
    spliced where they match. A window around the boundary is re-encoded and doubled until it
    matches each half on a run of tokens longer than the lookahead of the tokenizer's patterns.
    """
    if len(texts) == 1:
        return texts[0], ids[0]
    middle = len(texts) // 2
    left, left_ids = merge_encodings(texts[:middle], ids[:middle], encode)
    right, right_ids = merge_encodings(texts[middle:], ids[middle:], encode)
    radius = INITIAL_WINDOW_RADIUS
    while True:
        tail = left[_skip_combining_marks(left, len(left) - radius, -1) :]
        head = right[: _skip_combining_marks(right, radius, 1)]
        window_ids = encode(tail + head)
        left_splice = _find_splice_point(
            left_ids, encode(tail), window_ids, len(tail) == len(left)
        )
        right_splice = _find_splice_point(
            right_ids[::-1], encode(head)[::-1], window_ids[::-1], head == right
        )
        if left_splice and right_splice:
            (n_left, trim_start), (n_right, trim_end) = left_splice, right_splice
            remaining_ids = np.append(
                window_ids[: len(window_ids) - trim_end],
                right_ids[::-1][:n_right][::-1],
            )
            return left + right, np.append(
                left_ids[:n_left], remaining_ids[trim_start:]
            )
        radius *= 2


def _skip_combining_marks(text: str, index: int, direction: int) -> int:
    """Move ``index`` in ``direction`` past combining marks, which normalization may reorder."""
    index = min(max(index, 0), len(text))
    while 0 < index < len(text) and unicodedata.category(text[index]).startswith("M"):
        index += direction
    return index


def _find_splice_point(
    half_ids: np.ndarray,
    overlap_ids: np.ndarray,
    window_ids: np.ndarray,
    covers_half: bool,
) -> tuple[int, int] | None:
    """Return the splice point as token offsets into the half and the window, or None if not found.

    ``overlap_ids`` encodes the text they share. Its suffix matches the half and its prefix matches
    the window, which aligns the two token sequences.
    """
    if covers_half:
        return 0, 0
    prefix_len = _common_prefix_length(overlap_ids, window_ids)
    suffix_len = _common_prefix_length(overlap_ids[::-1], half_ids[::-1])
    if prefix_len + suffix_len - len(overlap_ids) < MIN_MATCHING_TOKENS:
        return None
    return len(half_ids) - len(overlap_ids) + prefix_len, prefix_len


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.append(a[:length] != b[:length], True).argmax())
