"""Text encoding with the `tokenizers` library, using a per-word cache of token ids."""

import json
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

# A full cache uses about 90 MB. Derived forms (capitalized or with trailing punctuation) are only
# added while the cache size is below the lower limit.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WITH_FORMS = 200_000
_MAX_WORD_BYTES = 32

# Normalizers whose effect never crosses a whitespace boundary.
_LOWERCASE = {"type": "Lowercase"}
_LOCAL_NORMALIZERS = [
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# Pre-tokenizers that drop whitespace and split letters from trailing punctuation.
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_BRACKETED_TOKEN_PATTERN = r"[<\[][^\s.,]*[>\]]"


class _TokenIdCache(dict[bytes, bytes]):
    """A cache of packed token ids by word. Once full, new words are encoded but not cached."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype, ignores_case: bool):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_type = dtype
        self._ignores_case = ignores_case

    def __missing__(self, word: bytes) -> bytes:
        max_size = _MAX_CACHED_WORDS
        if word.endswith((b".", b",")) and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
            max_size = _MAX_CACHED_WITH_FORMS
        elif self._ignores_case and word[:1].isupper() and word[:2].isalpha():
            ids = self[word[:1].lower() + word[1:]]
            max_size = _MAX_CACHED_WITH_FORMS
        elif word.isalpha() and word.islower():
            # Skip normalization and pre-tokenization, which are no-ops for lowercase ASCII words.
            tokens = self._model.tokenize(word.decode())
            ids = np.array([token.id for token in tokens], self._id_type).tobytes()
        else:
            ids = _encode(self._tokenizer, word, self._id_type)
        if len(self) < max_size and len(word) <= _MAX_WORD_BYTES:
            self[word] = ids
        return ids


def make_text_encoder(tokenizer_json: str, dtype: np.dtype) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed token ids using the given tokenizer."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    if not supports_per_word_encoding(config):
        return lambda text: _encode(tokenizer, text, dtype)
    cache = _TokenIdCache(
        tokenizer, dtype, _LOWERCASE in _get_component_steps(config["normalizer"])
    )
    return lambda text: b"".join(map(cache.__getitem__, text.split()))


def supports_per_word_encoding(config: dict) -> bool:
    """Return whether `config` guarantees that per-word and whole-text encoding give the same ids."""
    splitter, *rest = _get_component_steps(config["pre_tokenizer"]) or [None]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _get_component_steps(config["normalizer"])
        )
        and splitter in _WORD_SPLITTERS
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
        and all(
            re.fullmatch(_BRACKETED_TOKEN_PATTERN, token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _get_component_steps(config: dict | None) -> list[dict]:
    return (
        config.get("normalizers", config.get("pretokenizers", [config]))
        if config
        else []
    )


def _encode(tokenizer: Tokenizer, text: bytes, dtype: np.dtype) -> bytes:
    encoded = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
    return np.array(encoded.ids, dtype).tobytes()
