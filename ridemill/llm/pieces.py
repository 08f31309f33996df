"""Pre-tokenization: split text into the pieces that byte-level BPE encodes independently.

Which characters the split pattern treats as letters or digits depends on the regex engine's Unicode
version. Models are served with tiktoken, so training token ids must follow its Unicode version.
"""

from functools import cache

import numpy as np
import regex
import tiktoken

from ridemill.llm.vocabularies import SPLIT_PATTERN

_PRETOKEN_REGEX = regex.compile(SPLIT_PATTERN)
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_CODE_POINTS = 0x110000


def pretokenize(text: str) -> list[str]:
    """Split text into pre-tokens, treating letters and digits unknown to tiktoken as symbols."""
    unknown_chars = _chars_unknown_to_tiktoken()
    if text.isascii() or unknown_chars.isdisjoint(text):
        return _PRETOKEN_REGEX.findall(text)
    masked = "".join(
        "#" if character in unknown_chars else character for character in text
    )
    return [
        text[match.start() : match.end()] for match in _PRETOKEN_REGEX.finditer(masked)
    ]


@cache
def _chars_unknown_to_tiktoken() -> frozenset[str]:
    """Return the letters and digits matched by the ``regex`` package but not by tiktoken."""
    all_chars = (
        np.arange(_CODE_POINTS, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    regex_chars = "".join(regex.findall(f"{_LETTER_OR_DIGIT}+", all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "letters",
        pat_str=_LETTER_OR_DIGIT,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    tiktoken_chars = bytes(encoding.encode_ordinary(regex_chars)).decode()
    regex_codes, tiktoken_codes = (
        np.frombuffer(s.encode("utf-32-le"), "<u4")
        for s in (regex_chars, tiktoken_chars)
    )
    return frozenset(
        map(chr, np.setdiff1d(regex_codes, tiktoken_codes, assume_unique=True).tolist())
    )
