"""Fast encoding of text to token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
import re
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for byte-level BPE. Merges never cross pre-token boundaries.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Whitespace runs much longer than this cause a stack overflow in tiktoken's regex engine.
_MAX_WHITESPACE_RUN = 100_000


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """Encodes text to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE uses tiktoken with the same vocabulary, which is five times as fast. Other
    tokenizers, and text containing an added token or a very long whitespace run, fall back to
    ``tokenizers``. The tokenizer JSON is inspected at construction, and the encoder is then cheap to
    send to tasks.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._ranks = (
            _ranks(config["model"]["vocab"], self._added_tokens)
            if _is_plain_byte_bpe(config)
            else None
        )

    def __call__(self, text: str) -> np.ndarray:
        if (
            self._ranks
            and not any(token in text for token in self._added_tokens)
            and not _has_long_whitespace_run(text)
        ):
            return self._ranked.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bytes",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE whose merge order matches its token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return False
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _ranks(vocabulary: dict[str, int], added_tokens: list[str]) -> dict[bytes, int]:
    # The vocabulary stores printable Latin-1 bytes as is and maps the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable)), 0x100)
    )
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }


def _has_long_whitespace_run(text: str) -> bool:
    return len(text) > _MAX_WHITESPACE_RUN and any(
        len(run[0]) > _MAX_WHITESPACE_RUN for run in re.finditer(r"\s{64,}", text)
    )
