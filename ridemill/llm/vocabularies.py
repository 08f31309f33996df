"""Vocabulary files for public tokenizers."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass, field
from pathlib import Path

# Pre-tokenization pattern: byte-level BPE encodes each match separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_FILE_BYTES = 64 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary file's contents, serialized with tasks so executors need no local copy."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, file: str, base_dir: str | None = None) -> Vocabulary:
        """Load a file. Relative paths resolve against ``base_dir`` (default ``$TOKENIZER_DIR``)."""
        path = Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        return cls(path.name, path.read_bytes())

    def ranks(self) -> dict[bytes, int]:
        """Parse a ``.tiktoken`` file into a token-to-rank mapping. Ranks are also the token IDs."""
        lines = (line.split() for line in self.content.splitlines() if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in lines}
