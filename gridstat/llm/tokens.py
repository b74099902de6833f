"""Byte-level BPE token ids, fast enough for whole corpora.

The vocabulary is read from the folder given as ``tokenizer_dir`` (default:
environment variable TOKENIZER_DIR, which every executor's Python must have).
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import tiktoken

# The split pattern and the one special token of the 50k byte-level vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
# The splitting of very long white space runs out of stack, so it is cut out beforehand.
LONG_SPACE = 10_000
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}"
                         % LONG_SPACE)


@functools.lru_cache(maxsize=2)
def encoding(tokenizer_dir: str | None = None) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary, loaded once per Python process."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: END_OF_TEXT_ID})


def encode(text: str | None, tokenizer_dir: str | None = None, special: bool = True) -> np.ndarray:
    """Token ids of a text (null: none) as uint32.

    With ``special`` the end-of-text marker inside a text becomes its own id;
    without it the marker is ordinary text, so that id never comes out.
    """
    if not text:
        return np.zeros(0, np.uint32)
    if len(text) < LONG_SPACE:
        return _encode(text, tokenizer_dir, special)
    parts, at = [], 0
    for m in _LONG_SPACE.finditer(text):
        # White space before a word or sign is one piece but for its last character.
        alone = m.end() == len(text) or special and text.startswith(END_OF_TEXT, m.end())
        stop = m.end() if alone else m.end() - 1
        parts += [_encode(text[at: m.start()], tokenizer_dir, special), np.array(
            encoding(tokenizer_dir)._encode_single_piece(text[m.start(): stop]), np.uint32)]
        at = stop
    return np.concatenate([*parts, _encode(text[at:], tokenizer_dir, special)])


def _encode(text: str, tokenizer_dir: str | None, special: bool) -> np.ndarray:
    allowed = {END_OF_TEXT} if special and END_OF_TEXT in text else set()
    # encode_to_numpy checks a text for disallowed markers, which none are here.
    return encoding(tokenizer_dir).encode_to_numpy(
        text, allowed_special=allowed, disallowed_special=()).astype(np.uint32, copy=False)
