"""Token ids as the ``tokenizers`` library gives them.

A byte-level BPE tokenizer whose merges are numbered like its ids can be run by ``tiktoken``,
which gives the same ids several times faster; any other description runs in ``tokenizers``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# the split pattern of byte-level BPE: contractions, letters, digits, other signs, white space
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, path: str | None = None) -> str:
    """``path``, or the file ``name`` in the folder that the variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary as byte strings, if ids alone give the order of merging."""
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or spec.get("post_processor") or model.get("type") != "BPE" \
            or any(split.get(k) != v for k, v in plain.items()) \
            or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    special = {t["content"] for t in spec.get("added_tokens", [])}
    if merged != sorted(merged) or len(merged) + 256 != len(model["vocab"].keys() - special):
        return None
    byte = _bytes_of_characters()
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


@lru_cache(2)
def encoder(description: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, without added special tokens, truncation or padding."""
    spec = json.loads(description)
    added = spec.get("added_tokens", [])
    ranks = None if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added) else _ranks(spec)
    if ranks:
        fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                 special_tokens={t["content"]: t["id"] for t in added})
        return lambda text: fast.encode_to_numpy(text, allowed_special="all")
    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
