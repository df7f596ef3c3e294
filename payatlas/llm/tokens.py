"""Byte-level BPE tokenization with token ids cached per distinct word."""

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import cached_property
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 2**27
_BYTES_PER_ENTRY, _LONGEST_PLAIN_WORD = 140, 64

# The byte-level pre-tokenization pattern, and the bytes that tokenizer files store unescaped.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
_OTHER_SPACE = re.compile(r" (?<!\S )")


def load_tokenizer_config(path: str | None = None) -> dict:
    """Load a ``tokenizers`` JSON file and return the keyword arguments for ``WordEncoder``.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the ``$TOKENIZER_DIR`` directory.
    """
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = file.read_text(encoding="utf-8")
    config = json.loads(definition)
    if not _is_plain_byte_bpe(config):
        raise ValueError(
            f"{file} is not a plain byte-level BPE tokenizer with ids in merge order"
        )
    specials = [token["content"] for token in config["added_tokens"]]
    unescape_table = dict(
        enumerate(sorted(set(range(256)).difference(_VISIBLE_BYTES)), 256)
    )
    ranks = {
        token.translate(unescape_table).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in specials
    }
    return {"definition": definition, "ranks": ranks, "specials": specials}


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and merged_ids == sorted(set(merged_ids))
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(" " in token["content"] for token in added_tokens)
    )


class WordEncoder:
    """A much faster equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    A space that follows a non-whitespace character always starts a new token, so texts are split
    there and the ids of recently seen words are cached. On a cache miss, Latin-script words are
    encoded with tiktoken, which applies the same merges; all others fall back to the tokenizer.
    """

    def __init__(self, definition: str, ranks: dict[bytes, int], specials: list[str]):
        self._definition, self._ranks = definition, ranks
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        special_first_chars = re.escape("".join(special[0] for special in specials))
        self._plain = re.compile(
            rf"[^\u0250-\U0010ffff{special_first_chars}]{{,{_LONGEST_PLAIN_WORD}}}"
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        words_per_text = [
            (
                _SPACE_AFTER_WORD.split(text)
                if _OTHER_SPACE.search(text)
                else text.split(" ")
            )
            for text in texts
        ]
        first_word_ids = [self._ids_of(words.pop(0)) for words in words_per_text]
        self._learn(chain.from_iterable(words_per_text))
        return [
            np.frombuffer(
                prefix_ids + b"".join(map(self._known.__getitem__, words)), np.uintc
            )
            for prefix_ids, words in zip(first_word_ids, words_per_text)
        ]

    def _learn(self, words: Iterable[str]) -> None:
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        uncached_words = set(filterfalse(self._known.__contains__, words))
        token_ids = [self._ids_of(" " + word) for word in uncached_words]
        self._known.update(zip(uncached_words, token_ids))
        self._known_bytes += _BYTES_PER_ENTRY * len(token_ids) + 2 * sum(
            map(len, token_ids)
        )

    def _ids_of(self, text: str) -> bytes:
        if self._plain.fullmatch(text):
            return array("I", self._merger.encode_ordinary(text)).tobytes()
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
