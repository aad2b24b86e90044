"""Tokenize chunks of texts, encoding each distinct word only once.

Subword tokenizers spend nearly all their time on repeated words. If no token spans a word and the whitespace after it,
a text's token ids are the concatenation of its words' ids and can be looked up. If no token spans a word and its
trailing punctuation either, that is split off too, so "end", "end," and "end." share one cache entry.
"""

import os
import re
from collections.abc import Callable
from functools import cache, lru_cache
from itertools import product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortloom.errors import PreconditionError
from cohortloom.llm.ragged import Ragged
from cohortloom.llm.word_memory import WordCache

# Larger chunks have a higher proportion of repeated words.
ENCODING_CHUNK_BYTES = 2 * 1024**2
ID_TYPE = "<u4"
ID_BYTES = 4

_REMEMBERED_BYTES = 56 * 1024**2
_WORDS_PER_CALL = 1024
_SEPARATOR = "\uffff"
_SPLIT_PUNCTUATION = ".,"

# The probe text covers every character class on both sides of every kind of delimiter.
_WORD_SAMPLES = ("a", "Z", "7", ".", "'s", "é", "語", "\u0301")
_GAP_SAMPLES = (
    " ",
    "  ",
    "\n",
    "\n\n",
    " \n",
    "\n ",
    " \t",
    "\r\n",
    ".",
    ",",
    ". ",
    ", ",
    ".\n",
    ",\n",
)
_PROBE_TEXT = "".join(map("".join, product(_WORD_SAMPLES, _GAP_SAMPLES, _WORD_SAMPLES)))
# Latin, Greek and Cyrillic letters. No Unicode normalization form composes any two of them.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise PreconditionError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(folder, name))


def _split_into_words(
    texts: pa.Array, stops: str
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return the words of ``texts``, each with its leading delimiter, and the index of each text's first word.

    Splits before a space or line feed unless the preceding character might also be whitespace. Non-ASCII whitespace
    and the SentencePiece space marker all start with byte C2, E1, E2 or E3. Also splits between an ASCII letter and
    any of the ASCII punctuation marks in ``stops``.
    """
    data, offsets = Ragged.from_binary(texts)
    is_boundary = np.append((data == 0x20) | (data == 0x0A), True)
    is_boundary[1:] &= data > 0x20
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    for stop_byte in stops.encode():
        prev_indices = np.flatnonzero(data[1:] == stop_byte)
        is_boundary[prev_indices + 1] = (data[prev_indices] | 0x20) - np.uint8(
            ord("a")
        ) < 26
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


class ChunkEncoder:
    """Caching encoder that produces the same token ids as calling ``encode`` on whole texts.

    ``by_word`` enables word-by-word encoding, and ``stops`` lists the punctuation marks that may then start a word.
    """

    def __init__(
        self, encode: Callable[[list[str]], Ragged], by_word: bool, stops: str = ""
    ):
        self._encode = encode
        self._by_word = by_word
        self._stops = stops
        self._memory = WordCache(_REMEMBERED_BYTES)

    def __call__(self, texts: pa.LargeStringArray, end_id: int | None = None) -> Ragged:
        """Return the token ids of each text, followed by ``end_id`` if given."""
        words, starts = (
            _split_into_words(texts, self._stops)
            if self._by_word
            else (texts, np.arange(len(texts) + 1))
        )
        words = words.dictionary_encode()
        ids, word_offsets = Ragged.from_binary(
            self._ids_of(words.dictionary).take(words.indices), ID_TYPE
        )
        offsets = word_offsets[starts]
        if end_id is None:
            return Ragged(ids, offsets)
        return Ragged(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    def _ids_of(self, words: pa.LargeStringArray) -> pa.BinaryArray:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        cached_ids = self._memory.recall(words)
        if not cached_ids.null_count:
            return cached_ids
        new_words = words.filter(cached_ids.is_null())
        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[start : start + _WORDS_PER_CALL]
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        new_ids = pa.concat_arrays(
            [self._encode(batch).to_binary() for batch in batches]
        )
        self._memory.learn(new_words, new_ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)


def _pieces(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize a text that has no added tokens, returning the pieces passed to the model."""
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]


def _supports_word_splitting(tokenizer: Tokenizer, stops: str) -> bool:
    """Return whether splitting a text into words first leaves its pre-tokenized pieces unchanged."""
    added = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        token.rstrip or token.content.split() != [token.content] for token in added
    ):
        return False
    if any(stop in token.content for token in added for stop in stops):
        return False
    words, _ = _split_into_words(pa.array([_PROBE_TEXT]), stops)
    return _pieces(tokenizer, _PROBE_TEXT) == [
        piece for word in words.to_pylist() for piece in _pieces(tokenizer, word)
    ]


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter, and a leading space, to its pre-tokenized form.

    Returns an empty dict unless a run of letters always yields a single piece that matches the mapping.
    """
    if any(
        token.normalized or token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}
    letter_pieces = {letter: "".join(_pieces(tokenizer, letter)) for letter in _LETTERS}
    mapping = {
        letter: piece
        for letter, piece in letter_pieces.items()
        if _pieces(tokenizer, 3 * letter) == [3 * piece]
    }
    letters = "".join(mapping)
    mapping[" "] = "".join(_pieces(tokenizer, " a")).removesuffix(letter_pieces["a"])
    # Probe every case or script transition, and any word that appears in the tokenizer's own patterns.
    pattern_words = re.findall(
        r"[^\W\d_]+", f"{tokenizer.normalizer!r} {tokenizer.pre_tokenizer!r}"
    )
    runs = (
        letters,
        letters[::-1],
        "".join(map("".join, product(ascii_letters, repeat=2))),
        *pattern_words,
    )
    probes = map("".join, product(("", " "), runs))
    table = str.maketrans(mapping)
    return (
        mapping
        if all(
            _pieces(tokenizer, probe) == [probe.translate(table)] for probe in probes
        )
        else {}
    )


def _with_word_fast_path(
    tokenizer: Tokenizer, encode: Callable[[list[str]], Ragged]
) -> Callable[[list[str]], Ragged]:
    """Wrap ``encode`` to pass alphabetic words directly to the tokenizer's model, which is three times as fast."""
    letter_mapping = _build_letter_mapping(tokenizer)
    if not (letters := "".join(letter_mapping).strip()):
        return encode
    match_alphabetic = re.compile(f" ?[{letters}]+").fullmatch
    table = str.maketrans(letter_mapping)
    tokenize = tokenizer.model.tokenize

    def encode_words(words: list[str]) -> Ragged:
        matches = list(map(match_alphabetic, words))
        fallback_ids = iter(
            encode([word for word, match in zip(words, matches) if not match]).rows()
        )
        ids, offsets = [], [0]
        for word, match in zip(words, matches):
            ids += (
                [token.id for token in tokenize(word.translate(table))]
                if match
                else next(fallback_ids).tolist()
            )
            offsets.append(len(ids))
        return Ragged(np.array(ids, ID_TYPE), np.array(offsets))

    return encode_words


def _load_tokenizer(definition: bytes) -> Tokenizer:
    # Disable tokenizer parallelism, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def load_encoder(definition: bytes) -> ChunkEncoder:
    """Load an encoder from the contents of a ``tokenizers`` file. It never adds special tokens, truncates or pads.

    Each worker reuses the encoder and its word cache across tasks.
    """
    # Encoding many words in one call, with a custom separator token after each, is twice as fast as one call per
    # word. The unmodified tokenizer is then needed only for texts that contain the separator.
    tokenizer = _load_tokenizer(definition)
    get_original_tokenizer = cache(lambda: _load_tokenizer(definition))
    by_word = _supports_word_splitting(tokenizer, "")
    stops = (
        _SPLIT_PUNCTUATION
        if _supports_word_splitting(tokenizer, _SPLIT_PUNCTUATION)
        else ""
    )
    # Disable the model's internal cache: it only receives new words, so lookups would miss.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    tokenizer.add_special_tokens([_SEPARATOR])
    separator_id = tokenizer.token_to_id(_SEPARATOR)

    def encode(texts: list[str]) -> Ragged:
        if by_word:
            (joined,) = tokenizer.encode_batch_fast(
                [_SEPARATOR.join([*texts, ""])], add_special_tokens=False
            )
            ids = np.array(joined.ids, ID_TYPE)
            ends = np.flatnonzero(ids == separator_id)
            if len(ends) == len(texts):
                return Ragged(ids, np.append(0, ends + 1)).keep(ids != separator_id)
        encodings = get_original_tokenizer().encode_batch_fast(
            texts, add_special_tokens=False
        )
        return Ragged.from_lists([encoding.ids for encoding in encodings], ID_TYPE)

    return ChunkEncoder(
        _with_word_fast_path(tokenizer, encode) if by_word else encode, by_word, stops
    )
