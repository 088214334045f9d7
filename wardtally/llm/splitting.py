"""Pre-tokenize text into the pieces that byte-level BPE encodes independently.

Which characters count as letters or digits depends on a library's Unicode version. Models are served with tiktoken,
so characters found only in the newer Unicode tables of `regex` must be treated as symbols, as tiktoken does.
"""

from collections.abc import Callable

import numpy as np
import regex
import tiktoken

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_SYMBOL = "\N{REPLACEMENT CHARACTER}"
_NUM_CODE_POINTS = 0x110000


def make_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that returns the full text of every match of `pattern` in a string."""
    compiled = regex.compile(pattern)
    unknown_chars = _unknown_to_tiktoken()
    translation_table = dict.fromkeys(map(ord, unknown_chars), _SYMBOL)

    def split(text: str) -> list[str]:
        if not compiled.groups and (text.isascii() or unknown_chars.isdisjoint(text)):
            return compiled.findall(text)
        return [
            text[match.start() : match.end()]
            for match in compiled.finditer(text.translate(translation_table))
        ]

    return split


def _unknown_to_tiktoken() -> frozenset[str]:
    """Return the letters and digits known to `regex` that tiktoken drops under a letter-or-digit pattern."""
    all_chars = (
        np.arange(_NUM_CODE_POINTS, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    regex_chars = "".join(regex.findall(f"{_LETTER_OR_DIGIT}+", all_chars))
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "letters",
        pat_str=_LETTER_OR_DIGIT,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    tiktoken_chars = encoding.decode(encoding.encode_ordinary(regex_chars))
    return frozenset(
        map(
            chr,
            np.setdiff1d(
                _code_points(regex_chars),
                _code_points(tiktoken_chars),
                assume_unique=True,
            ),
        )
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
