"""Byte-level BPE token ids, as the tokenizer's own library gives them, at higher speed.

A byte-level BPE file without a normaliser whose merges are ranked by token id defines the
same ids in tiktoken, which encodes such text several times faster. Any other file is
refused: its prefixes don't follow from its tokens.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

#: How byte-level BPE splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
DEFAULT_FILE = "byte_bpe_50k.json"


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def byte_symbols() -> dict[str, int]:
    """The printable symbol that stands for each byte: itself where printable, else from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenEncoder:
    """Token ids of whole texts. Special strings in a text count as the library's default has them."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.fast = None
        self.special = [t["content"] for t in spec["added_tokens"]]
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        byte_level = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        if model.get("type") == "BPE" and byte_level and not spec["normalizer"] and not spec["truncation"]:
            symbols = byte_symbols()
            special = {t["content"]: t["id"] for t in spec["added_tokens"]}
            ranks = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
            pairs = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
            order = [model["vocab"][m.replace(" ", "")] for m in pairs]
            plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"])
            if order == sorted(order) and plain:
                self.ranks = ranks
                self.sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
                self.sizes[list(ranks.values())] = [len(t) for t in ranks]
                self.longest = int(self.sizes.max())
                self.path = path
                self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        if self.fast is None:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")

    def ids(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.uint32)
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=()).astype(np.uint32, copy=False)
        except ValueError:  # its splitting gives up on some very long runs, as of white space
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per worker process and file."""
    return TokenEncoder(path)
