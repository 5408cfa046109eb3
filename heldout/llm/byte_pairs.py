"""Byte-pair encoding of whole texts, whatever they hold.

These helpers run inside Spark tasks.  The encoder's split pattern looks ahead
in white space, which exhausts its stack in runs of a million characters; long
runs are therefore encoded apart, with the same result.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_RUN = 50_000
# the characters with the Unicode property White_Space
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


def ranks_of_lines(content: bytes) -> dict[bytes, int]:
    """The ranks of a file with a base 64 token and its number per line."""
    pairs = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves; the other bytes take
    the letters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def ranks_of_vocabulary(content: bytes) -> dict[bytes, int]:
    """The ranks of a byte-level tokenizer file in JSON, without its special tokens."""
    tokenizer, letters = json.loads(content), byte_letters()
    special = {token["content"] for token in tokenizer["added_tokens"]}
    return {bytes(letters[c] for c in token): rank for token, rank in tokenizer["model"]["vocab"].items() if token not in special}


def text_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """A function from a text to its token numbers; strings of special tokens are ordinary text."""
    import tiktoken

    whole = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    run = tiktoken.Encoding("run", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        tokens, start = [], 0
        for match in SPACES.finditer(text) if len(text) >= LONG_RUN else ():
            # the last space of a run belongs to what follows
            end = match.end() - (match.end() < len(text))
            tokens += whole.encode_ordinary(text[start : match.start()]) + run.encode_ordinary(text[match.start() : end])
            start = end
        return tokens + whole.encode_ordinary(text[start:]) if start else whole.encode_ordinary(text)

    return encode
