"""Pretrained tokenizers, loaded from files and shipped to the executors."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

Encoder = Callable[[list[str]], list[list[int]]]

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read a ``.json`` or ``.model`` file from ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{name} is neither a tokenizers nor a sentencepiece file")
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 of the library version and file contents, since either can affect token ids."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encoder(self, bare: bool = False) -> Encoder:
        """Return a single-threaded encoder with no added special tokens, truncation or padding.

        With ``bare``, a ``tokenizers`` encoder skips normalisation and pre-tokenization, passing
        each text directly to the model as one already normalised word.
        """
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [processor.encode(text) for text in texts]

        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer = Tokenizer(tokenizer.model) if bare else tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
