"""Tokenizers read from vocabulary files, ready to use inside tasks."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# How byte-level BPE cuts a text before merging, as its published encoders state it.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _byte_level_ranks(spec: dict) -> dict[bytes, int] | None:
    """Merge ranks by bytes, if the file is plain byte-level BPE with ids in merge order."""
    model, cut = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE" and cut.get("type") == "ByteLevel"
        and not cut.get("add_prefix_space") and cut.get("use_regex", True)
        and not spec.get("normalizer") and not model.get("dropout")
        and not model.get("ignore_merges")
        and all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"])
                for t in spec["added_tokens"])
    )
    if not plain:
        return None
    letters, special = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(model["vocab"].get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    return {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in special}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, without added special tokens.

    ``.model`` files run on sentencepiece and ``.json`` files on tokenizers.
    Plain byte-level BPE files run on tiktoken, which merges the same
    vocabulary several times faster and gives the same ids.  Special strings
    inside a text count as their special token, as tokenizers has it.
    """
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.asarray(pieces.encode(text, num_threads=1), np.uint32)

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if ranks := _byte_level_ranks(spec):
        import tiktoken

        fast = tiktoken.Encoding(
            os.path.basename(path), pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks,
            special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]},
        )

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # a run of white space too long for its pattern matcher
                return _library_encoder(path)(text)

        return encode
    return _library_encoder(path)


@lru_cache(maxsize=2)
def _library_encoder(path: str) -> Callable[[str], np.ndarray]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.asarray(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def load_decoder(path: str) -> Callable[[np.ndarray], str]:
    """A function from token ids back to their text, special tokens included; ``.json`` files only."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    return lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False)
