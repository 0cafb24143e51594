"""Tokenizer files, read on the driver and sent to the workers as text.

The workers need no copy of the file. Its size is that of a vocabulary, a few
megabytes whatever the corpus.
"""

from __future__ import annotations

from pathlib import Path

from tokenizers import Tokenizer

# White space at which texts are cut into words before they are encoded.
WORD_BREAKS = " \t\n\v\f\r"


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer that drops white space, so that words can be encoded one by one.

    Raises ValueError for a tokenizer whose tokens depend on the space around a word.
    """
    spec = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(spec)
    words = ["The", "end,", "it's", "3x"]
    apart = [i for w in words for i in ids_of(tokenizer, w)]
    if any(ids_of(tokenizer, s + s.join(words) + s) != apart for s in WORD_BREAKS):
        raise ValueError(f"{path}: white space changes the tokens of the words around it")
    return spec


def load_tokenizer(spec: str) -> Tokenizer:
    """The tokenizer without truncation and padding."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ids_of(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids
