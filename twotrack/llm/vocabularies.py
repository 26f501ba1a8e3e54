"""Helpers to locate and parse tokenizer files and to build the pre-tokenization regex for rank files."""

import base64
import os
import sys
from functools import cache

import numpy as np
import tiktoken

from twotrack import storage


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return storage.join(directory, name)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a .tiktoken file into a token-to-rank mapping. Each line holds a base64-encoded token and its rank."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in filter(None, map(bytes.split, content.splitlines()))
    }


@cache
def split_pattern() -> str:
    """Return the pre-tokenization regex for rank files: contractions, letters, numbers, other symbols, whitespace.

    The set of letters changes with each Unicode version, so the character classes are expanded into explicit ranges
    for ``re`` to match tiktoken, which defines the file format. tiktoken is used only for this purpose.
    """
    letter, number, space = map(_code_point_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    word_pattern = f" ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    return f"'s|'t|'re|'ve|'m|'ll|'d|{word_pattern}|[{space}]+(?![^{space}])|[{space}]+"


def _code_point_ranges(character_class: str) -> str:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.array(
        list(map(ord, encoding.decode(encoding.encode_ordinary(all_chars))))
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
