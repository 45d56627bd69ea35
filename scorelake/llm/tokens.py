"""Token ids of texts in the byte-level vocabulary of 50,257 entries."""

from __future__ import annotations

import base64
import json
import os

import numpy as np

# How the vocabulary cuts text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Encodes whole texts; added tokens have their one id wherever a text names them.

    The ids are those of the ``tokenizers`` library.  ``tiktoken`` finds them in a quarter
    of its time but gives up on white space of hundreds of thousands of characters in a
    row; ``tokenizers`` itself encodes such texts.  ``folder`` holds the vocabulary files,
    by default the folder in TOKENIZER_DIR."""

    def __init__(self, folder: str | None = None):
        import tiktoken

        self.path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
        with open(f"{self.path}.tiktoken", "rb") as file:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, file)}
        with open(f"{self.path}.json", encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)
        self.patient = None

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """The ids of ``text`` (NULL: none) and then ``end``, as little-endian unsigned
        32-bit numbers."""
        try:
            ids = self.fast.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            if self.patient is None:
                from tokenizers import Tokenizer
                self.patient = Tokenizer.from_file(f"{self.path}.json")
            ids = self.patient.encode(text, add_special_tokens=False).ids
        return np.append(np.asarray(ids, "<u4"), np.uint32(end)).astype("<u4")
