"""Tokenization using a Hugging Face `tokenizers` file, with per-word caching when it does not change the output."""

import json
import os
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cordonlens.llm.batches import (
    MemoizedFunction,
    to_binary_array,
    byte_view,
    chunk_texts,
)

_OTHER, _LETTER, _SIGN, _SPACE, _NEWLINE = range(5)
# Limit the input per call, as `tokenizers` uses about 100 bytes of memory per token while encoding.
_ENCODE_BYTES = 1 << 18


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Batch encoder matching `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A standard byte-level tokenizer never merges across words, so texts are split at guaranteed pre-tokenizer
    boundaries and only uncached segments are encoded. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_word = _supports_word_splitting(json.loads(tokenizer_json))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encode_words(self) -> MemoizedFunction:
        return MemoizedFunction(self._encode_each)

    def largest_id(self) -> int:
        return max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        data, offsets = byte_view(texts)
        if self._by_word:
            boundaries = _find_word_boundaries(data, offsets)
            ids = self._encode_words(to_binary_array(data, boundaries))
            return (
                ids.values.to_numpy(),
                ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
            )
        ids = self._encode_each(to_binary_array(data, offsets))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        list_type = pa.list_(pa.uint32())
        encoded_chunks = []
        for chunk in chunk_texts(texts, _ENCODE_BYTES, row_bytes=16):
            decoded = [
                text.decode(errors="replace") for text in texts[chunk].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], list_type)
            )
        return pa.chunked_array(encoded_chunks, list_type).combine_chunks()


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return all `offsets` plus positions where the byte-level regex splits regardless of the remaining text."""
    class_lookup = np.full(256, _OTHER, np.uint8)
    class_lookup[list(string.ascii_letters.encode())] = _LETTER
    class_lookup[list((string.digits + string.punctuation).encode())] = _SIGN
    class_lookup[ord(" ")], class_lookup[ord("\n")] = _SPACE, _NEWLINE
    char_classes = class_lookup[data]
    is_visible = (char_classes == _LETTER) | (char_classes == _SIGN)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    # UTF-8 characters with a leading byte from 0xC3 to 0xDF are never whitespace.
    can_start_word = (
        is_visible | ((data >= 0xC3) & (data <= 0xDF))
    ) & ~is_text_boundary[:-1]
    is_boundary = is_text_boundary.copy()
    # A pipe after a letter may close a special token like <|end|>, which must not be split.
    is_boundary[1:-1] |= (
        (char_classes[:-1] == _LETTER)
        & (char_classes[1:] > _LETTER)
        & (data[1:] != ord("|"))
    )
    is_boundary[:-2] |= (char_classes[:-1] == _SPACE) & can_start_word[1:]
    is_boundary[2:-1] |= (
        is_visible[:-2] & (char_classes[1:-1] == _NEWLINE) & can_start_word[2:]
    )
    return np.flatnonzero(is_boundary)


def _supports_word_splitting(config: dict) -> bool:
    """Return whether `_find_word_boundaries` is valid for this tokenizer.

    Requires the standard byte-level regex, no prefix space, normalizer or dropout, and only added tokens like `<|end|>`.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(
            _is_simple_special_token(token) for token in config.get("added_tokens", ())
        )
    )


def _is_simple_special_token(token: dict) -> bool:
    text = token["content"]
    needs_context = token["single_word"] or token["lstrip"] or token["rstrip"]
    return (
        text.startswith("<|")
        and text.endswith("|>")
        and text[2:-2].isalpha()
        and not needs_context
    )
