"""Batch text encoding with a byte-level BPE tokenizer file from the `tokenizers` library.

Token ids match that library's output with `add_special_tokens=False`, so the string of an added
token encodes to that token's id. Encoding is about ten times faster because the words of a batch
are deduplicated and then encoded with `tiktoken`.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from traitmill.llm.ragged import flatten, lengths_to_offsets, to_binary

# Byte-level pre-tokenization pattern, applied before the BPE merges.
_SPLIT_PATTERN = (
    r"(?:'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class ByteVocabulary:
    """The model's token bytes indexed by id, and a mapping from added tokens to their ids."""

    tokens: list[bytes]
    added: dict[bytes, int]

    def __len__(self) -> int:
        return max(len(self.tokens), 1 + max(self.added.values(), default=0))


def read_byte_vocabulary(path: str) -> ByteVocabulary:
    """Read the vocabulary from a tokenizer file. Raises `ValueError` for unsupported tokenizers."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not is_byte_level or pre_tokenizer["add_prefix_space"] or spec.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids) or max(model["vocab"].values()) >= len(
        model["vocab"]
    ):
        raise ValueError(f"The ids of {path} do not follow the order of its merges")
    added_tokens = spec.get("added_tokens") or []
    has_match_options = any(
        token.get(key)
        for token in added_tokens
        for key in ("single_word", "lstrip", "rstrip")
    )
    if (
        has_match_options
        or len({token.get("normalized") for token in added_tokens}) > 1
    ):
        raise ValueError(
            f"The added tokens of {path} are not all matched as plain strings"
        )
    # Printable bytes map to themselves; the rest map to consecutive code points starting at 256.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))
    tokens = sorted(model["vocab"], key=model["vocab"].get)
    return ByteVocabulary(
        [token.translate(byte_decoder).encode("latin-1") for token in tokens],
        {token["content"].encode(): token["id"] for token in added_tokens},
    )


class BytePairEncoder:
    """Encodes text columns to token ids. Create one instance per task."""

    def __init__(self, vocabulary: ByteVocabulary):
        ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
        self._encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.array(
            [len(token) for token in vocabulary.tokens], np.int32
        )
        self._added = vocabulary.added
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"(%b)" % b"|".join(map(re.escape, longest_first))
        )

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls have no tokens."""
        if not self._added or not self._added_pattern.search(flatten(texts)[0].data):
            return self._encode_plain(texts)
        # After splitting, plain text segments (possibly empty) alternate with added tokens.
        raw = texts.cast(pa.large_binary()).to_pylist()
        splits = [self._added_pattern.split(text or b"") for text in raw]
        segments = pa.array(
            [part for split in splits for part in split[::2]], pa.large_binary()
        )
        ids, counts = self._encode_plain(segments)
        bounds = lengths_to_offsets([len(split) // 2 + 1 for split in splits])
        precedes_added_token = np.ones(len(segments), bool)
        precedes_added_token[bounds[1:] - 1] = False
        added_ids = [self._added[token] for split in splits for token in split[1::2]]
        ids = np.insert(ids, counts.cumsum()[precedes_added_token], added_ids)
        return ids, np.diff(lengths_to_offsets(counts + precedes_added_token)[bounds])

    def _encode_plain(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, lengths = flatten(texts)
        offsets = lengths_to_offsets(lengths)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & _ends_non_whitespace(data)[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, np.diff(boundaries)).dictionary_encode()
        ids, counts = flatten(
            self._encode_words(words.dictionary).take(words.indices), np.uint32
        )
        return ids, np.diff(
            lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words with safe boundaries at both ends are encoded in one call."""
        data, lengths = flatten(words)
        offsets = lengths_to_offsets(lengths)
        is_inner = (data[offsets[:-1]] == ord(" ")) & _ends_non_whitespace(data)[
            offsets[1:] - 1
        ]
        ids = self._ids(data[np.repeat(is_inner, lengths)].tobytes())
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(lengths[is_inner]),
        )
        outer_ids = [
            self._ids(word).tobytes() for word in words.filter(~is_inner).to_pylist()
        ]
        encoded = pa.concat_arrays(
            [to_binary(ids, np.diff(ends)), pa.array(outer_ids, pa.binary())]
        )
        positions = np.where(
            is_inner, is_inner.cumsum(), is_inner.sum() + (~is_inner).cumsum()
        )
        return encoded.take(positions - 1)

    def _ids(self, text: bytes) -> np.ndarray:
        return self._encoding.encode_to_numpy(
            text.decode(errors="replace"), disallowed_special=()
        )


def _ends_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes guaranteed to end a non-whitespace character.

    No token spans such a byte and a following space.
    """
    is_non_whitespace = data - 0x21 < 0x7F - 0x21
    is_non_whitespace[1:] |= data[:-1] - 0xC3 < 0xE0 - 0xC3
    return is_non_whitespace
