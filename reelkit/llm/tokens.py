"""Byte-pair tokenizers for use inside Spark tasks."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken

#: The split pattern that belongs to the byte-level vocabularies.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
           r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
END_OF_TEXT = "<|endoftext|>"
#: Runs of blanks that the split pattern can't match without exhausting its stack.
_BLANKS = re.compile(r"[^\S\x1C-\x1F]{10000,}")


def ranks_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """The path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once in each Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def encode(encoding: tiktoken.Encoding, text: str, special: bool = False) -> list[int]:
    """The token ids of a text. ``special`` end-of-text marks in it are one token.

    Long runs of blanks are pieces of their own, as the split pattern would have
    them: it leaves the last blank to what follows.
    """
    if special and END_OF_TEXT in text:
        first, *others = text.split(END_OF_TEXT)
        ids = encode(encoding, first)
        for other in others:
            ids += [encoding.eot_token, *encode(encoding, other)]
        return ids
    ids, at = [], 0
    for run in _BLANKS.finditer(text) if len(text) >= 10000 else ():
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:] if at else text)
