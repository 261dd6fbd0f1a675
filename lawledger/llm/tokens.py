"""The ids that a `tokenizers` definition gives, as NumPy arrays inside tasks.

A plain byte-level BPE is run by tiktoken, which is several times as fast, once its merges are shown to give
the same ids there. Any other definition, and any text that the two could read differently, goes to `tokenizers`.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the byte-level pre-tokenizer cuts a text into words, but for one rule: a run of white space leaves its last
# character to what follows. As a lookahead, that rule would halve tiktoken's speed, so texts are cut there beforehand.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
# Unicode's white space. Python's own class has four control characters more.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0  -     　"
_WHITESPACE_RUN_END = re.compile(
    f"[{_WHITESPACE_CHARS}](?=[{_WHITESPACE_CHARS}][^{_WHITESPACE_CHARS}])"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


@dataclass(frozen=True)
class TextTokenizer:
    """A tokenizer's definition, read once and sent along with the tasks, so that executors need no file."""

    definition: str
    size: int
    added_tokens: tuple[str, ...]
    ranks: dict[bytes, int] | None

    @classmethod
    def load(cls, file: str) -> "TextTokenizer":
        """Read a `tokenizers` JSON file. Truncation and padding are switched off."""
        tokenizer = Tokenizer.from_file(file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        added = tuple(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        return cls(
            definition,
            tokenizer.get_vocab_size(),
            added,
            _build_mergeable_ranks(tokenizer, json.loads(definition), added),
        )

    def encoder(self, special_as_text: bool = False) -> Callable[[str], np.ndarray]:
        """A function from a text to its ids, as uint32, with none added around them. Make one per task.

        With `special_as_text`, the spelling of a special token in a text is ordinary text.
        """

        @cache
        def general() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.encode_special_tokens = special_as_text
            return tokenizer

        fast = self.ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        def encode(text: str) -> np.ndarray:
            if not fast or any(token in text for token in self.added_tokens):
                return np.array(
                    general().encode(text, add_special_tokens=False).ids, np.uint32
                )
            cuts = [
                0,
                *(match.end() for match in _WHITESPACE_RUN_END.finditer(text)),
                len(text),
            ]
            parts = (text[start:stop] for start, stop in pairwise(cuts))
            return np.concatenate(
                [fast.encode_to_numpy(part, disallowed_special=()) for part in parts]
            )

        return encode


def _build_mergeable_ranks(
    tokenizer: Tokenizer, definition: dict, added: tuple[str, ...]
) -> dict[bytes, int] | None:
    """The vocabulary as ranked byte strings, if merging by those ranks is sure to give the tokenizer's ids.

    That holds if the ids ascend with the merges and every token's own bytes merge into that token.
    """
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        definition["normalizer"]
        or not splitter.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        or model["type"] != "BPE"
        or any(map(model.get, options))
    ):
        return None
    vocabulary = {token: i for token, i in model["vocab"].items() if token not in added}
    merged = [model["vocab"][left + right] for left, right in model["merges"]]
    if merged != sorted(merged) or any(
        len(tokenizer.model.tokenize(token)) != 1 for token in vocabulary
    ):
        return None
    # A printable byte is written as itself, and the others, in their order, as the characters from U+0100 on.
    hidden = [byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()]
    to_bytes = {256 + i: byte for i, byte in enumerate(hidden)}
    ranks = {
        token.translate(to_bytes).encode("latin-1"): i
        for token, i in vocabulary.items()
    }
    return ranks if all(bytes([byte]) in ranks for byte in range(256)) else None
