"""Encode batches of texts to exact token ids using a Hugging Face `tokenizers` file.

Most words in a corpus repeat. If the tokenizer is guaranteed to encode words independently, each
task encodes every distinct word once and assembles the texts from the cached ids.
"""

import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 1 << 21
CACHE_BYTES = 24 << 20
BYTES_PER_CALL = 8192

# Pipeline steps that never cross a word boundary and need only a few characters of lookahead.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_ALPHABET = {"type": "ByteLevel", "add_prefix_space": False}
_SPACE_IN_BYTE_ALPHABET = "Ġ"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenizerFile:
    """A tokenizer definition, read on the driver and serialized with the tasks.

    Attributes:
        is_wordwise: Whether the pipeline is known to split text into words with only a few
            characters of lookahead and no lookbehind, and then encode each word independently.
        reach: Maximum distance in characters at which a chunk boundary can affect a word boundary.
        punctuation: Characters that always start a new word when they follow a letter.
        marks_ends: Whether tokens mark the end of a word rather than its start.
        border_ids: Ids of the tokens that carry the word boundary marker.
    """

    def __init__(self, path: str) -> None:
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        definition.update(truncation=None, padding=None, post_processor=None)
        self._json = json.dumps(definition)
        added_tokens = [token["content"] for token in definition["added_tokens"]]
        self.is_wordwise = _is_wordwise(definition)
        self.reach = 3 + max(map(len, added_tokens), default=0)
        self.punctuation = set(string.punctuation).difference(*added_tokens)

        suffix = definition["model"].get("end_of_word_suffix")
        self.marks_ends = bool(suffix)
        self.border_ids = [
            token_id
            for token, token_id in self.load().get_vocab().items()
            if (
                token.endswith(suffix)
                if suffix
                else token.startswith(_SPACE_IN_BYTE_ALPHABET)
            )
        ]

    def load(self) -> Tokenizer:
        """Load the tokenizer with post-processing, truncation and padding disabled."""
        return Tokenizer.from_str(self._json)


class CachingEncoder:
    """A per-task tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, file: TokenizerFile) -> None:
        # Each task has one core, and the library's thread pool would compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self._file = file.load(), file
        self._is_border = np.isin(
            np.arange(self.tokenizer.get_vocab_size()), file.border_ids
        )
        self._kinds, self._may_precede = _build_word_boundary_tables(file.punctuation)
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. `texts` must not contain nulls."""
        for text_slice in _slice_by_bytes(texts.cast(pa.large_string()), SLICE_BYTES):
            yield from self._encode_slice(text_slice)

    def _encode_slice(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        data, text_offsets = _get_arrow_buffers(texts)
        word_offsets = text_offsets
        if self._file.is_wordwise:
            word_offsets = np.sort(
                np.concatenate((text_offsets, self._word_ends(data))), kind="stable"
            )
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        cache_indices = self._learn(
            pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
        )
        ids, id_offsets = _get_arrow_buffers(self._ids.take(cache_indices))
        split_points = (
            id_offsets[np.searchsorted(word_offsets, text_offsets[1:-1])]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.split(ids.view(TOKEN_ID_DTYPE), split_points)

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        byte_classes = self._kinds.take(data[2:])
        positions = np.flatnonzero(byte_classes)
        preceding_pairs = data[positions].astype(np.int32) << 8 | data[positions + 1]
        return (
            positions[self._may_precede[byte_classes[positions], preceding_pairs]] + 2
        )

    def _learn(self, words: pa.LargeStringArray) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        distinct = words.dictionary_encode()
        matches = pc.index_in(self._words, distinct.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = np.flatnonzero(cache_indices < 0)
        can_concat = np.asarray(
            pc.match_substring_regex(distinct.dictionary.take(misses), r"^ \pL+$")
        )
        can_concat = can_concat & self._file.is_wordwise
        all_words, all_ids = [self._words], [self._ids]
        for subset, encode in (
            (misses[can_concat], self._together),
            (misses[~can_concat], self._one_by_one),
        ):
            cache_indices[subset] = sum(map(len, all_words)) + np.arange(len(subset))
            all_words.append(distinct.dictionary.take(subset))
            all_ids += map(encode, _slice_by_bytes(all_words[-1], BYTES_PER_CALL))
        self._words, self._ids = pa.concat_arrays(all_words), pa.concat_arrays(all_ids)
        return cache_indices[distinct.indices.to_numpy()]

    def _together(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Encode space-prefixed alphabetic words as one string, which is three times as fast.

        Every word has a boundary token, so the ids can be split on those tokens if there is exactly
        one per word. Otherwise, fall back to encoding each word separately.
        """
        text = _get_arrow_buffers(words)[0].tobytes().decode()
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        boundaries = np.flatnonzero(self._is_border.take(ids, mode="clip"))
        if len(boundaries) != len(words):
            return self._one_by_one(words)
        end_offsets = (
            boundaries + 1
            if self._file.marks_ends
            else np.append(boundaries[1:], len(ids))
        )
        return _as_binary(ids, end_offsets)

    def _one_by_one(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        encodings = self.tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        ids = np.array(
            [token_id for encoding in encodings for token_id in encoding.ids],
            TOKEN_ID_DTYPE,
        )
        return _as_binary(ids, np.cumsum(list(map(len, encodings))))

    def _forget(self) -> None:
        self._words, self._ids = pa.nulls(0, pa.large_string()), pa.nulls(
            0, pa.large_binary()
        )


def _slice_by_bytes(
    values: pa.LargeStringArray, n_bytes: int
) -> Iterator[pa.LargeStringArray]:
    """Split `values` into consecutive slices, each under `n_bytes` excluding its last value."""
    _, offsets = _get_arrow_buffers(values)
    starts = np.flatnonzero(np.diff(offsets[:-1] // n_bytes, prepend=-1))
    return (values[start:end] for start, end in zip(starts, [*starts[1:], len(values)]))


def _get_arrow_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a large string or binary array."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _as_binary(ids: np.ndarray, end_offsets: np.ndarray) -> pa.LargeBinaryArray:
    offsets = np.append(0, end_offsets).astype(np.int64) * TOKEN_ID_DTYPE.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(end_offsets), buffers)


def _build_word_boundary_tables(punctuation: set[str]) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each byte's class and the byte pairs after which a class ends a word.

    A space or newline always ends a word after non-whitespace, and punctuation does after a letter.
    """
    space_class, punct_class = 1, 2
    byte_classes = np.zeros(256, np.uint8)
    may_precede = np.zeros((3, 256, 256), bool)
    byte_classes[list(b" \n")], byte_classes[list(map(ord, punctuation))] = (
        space_class,
        punct_class,
    )
    may_precede[space_class, :, ord(" ") + 1 :] = True
    may_precede[punct_class][:, list(string.ascii_letters.encode())] = True
    for character in map(chr, range(0x80, 0x3001)):
        *leading, second_last, last = character.encode()
        if character.isspace():
            may_precede[space_class, second_last, last] = False
        elif not leading and character.lower().isalpha():
            may_precede[punct_class, second_last, last] = True
    return byte_classes, may_precede.reshape(3, -1)


def _is_wordwise(definition: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = definition.get(stage)
        return [] if step is None else step.get(sequence_key, [step])

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    def is_simple_token(token: dict) -> bool:
        is_one_word = token["content"].split() == [token["content"]]
        return is_one_word and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    splitter, *other_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            matches_any(step, _WORDWISE_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and matches_any(splitter, _WORD_SPLITTERS)
        and all(
            matches_any(step, (_BYTE_ALPHABET,)) for step in other_steps or [splitter]
        )
        and all(map(is_simple_token, definition["added_tokens"]))
    )
