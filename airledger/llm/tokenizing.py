"""Token ids of whole text batches, encoding each distinct word once per batch.

A byte-level tokenizer never joins a word with the white space after it, so a
text is cut before each run of white space. The distinct parts are written one
after the other and encoded in few calls; the bytes that each token stands for
tell which part it belongs to.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

from airledger.llm.scan import IS_SPACE, Texts, span_hash

# How the byte-level pre-tokenizer splits a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _encoder(path: str):
    """A function from a list of texts to their id arrays, and the bytes per token id.

    A plain byte-level vocabulary whose merges stand in id order gives the same
    ids in tiktoken, several times faster; any other file uses tokenizers, which
    leaves the bytes per token unknown (None).
    """
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
    plain = model.get("type") == "BPE" and splitter.get("type") == "ByteLevel" and not (
        splitter.get("add_prefix_space") or spec.get("normalizer") or model.get("ignore_merges")
    )
    if plain:
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        made = [model["vocab"].get(m.replace(" ", "")) for m in merges]
        plain = None not in made and made == sorted(made)
    if not plain:
        tokenizer = Tokenizer.from_file(path)
        return lambda texts: [
            np.array(e.ids, dtype=np.uint32)
            for e in tokenizer.encode_batch(texts, add_special_tokens=False)
        ], None

    import tiktoken

    of_char = _printable_bytes()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {
        bytes(of_char[c] for c in token): rank
        for token, rank in model["vocab"].items()
        if token not in special
    }
    encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    token_bytes = np.zeros(encoding.max_token_value + 1, dtype=np.int64)
    for token, rank in ranks.items():
        token_bytes[rank] = len(token)
    for token, rank in special.items():
        token_bytes[rank] = len(token.encode())
    return lambda texts: [encoding.encode_to_numpy(t, allowed_special="all") for t in texts], token_bytes


class BatchTokenizer:
    """Encodes batches of texts to one flat id array."""

    def __init__(self, path: str):
        self._encode, self._token_bytes = _encoder(path)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Flat token ids, and each text's offset among them."""
        starts = part_starts(texts)
        if len(starts) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        ends = np.append(starts[1:], len(texts.data))
        _, sample, which = np.unique(
            span_hash(texts.prefix_hash(), starts, ends), return_index=True, return_inverse=True
        )
        pool, begin = self._encode_parts(texts.data, starts[sample], ends[sample])
        length = np.diff(begin)[which]
        total = np.concatenate([[0], np.cumsum(length)])
        place = np.arange(total[-1]) + np.repeat(begin[which] - total[:-1], length)
        return pool[place], total[np.searchsorted(starts, texts.offsets)]

    def _encode_parts(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given parts of ``data``, and each part's offset among them."""
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        data = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
        written = data.tobytes()
        # Replaced bytes would shift all that follows, so parts of such texts are encoded singly.
        together = self._token_bytes is not None and len(written.decode("utf-8", "ignore").encode()) == len(written)
        calls = offsets
        if together:
            # Parts that would change each other's tokens start a new call.
            free = np.isin(offsets, part_starts(Texts(data, offsets[[0, -1]])))
            free[[0, -1]] = False
            calls = offsets[~free]
        calls = calls.tolist()
        ids = self._encode([written[a:b].decode("utf-8", "replace") for a, b in zip(calls, calls[1:])])
        pool = np.concatenate(ids)
        if not together:
            return pool, np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)
        reached = np.concatenate([[0], np.cumsum(self._token_bytes[pool])])
        return pool, np.searchsorted(reached, offsets)


def part_starts(texts: Texts) -> np.ndarray:
    """Where texts may be cut without changing their tokens: before white space after a word.

    Bytes that may end a non-ASCII space count as white space on the left side.
    """
    data = texts.data
    cut = np.zeros(len(data), dtype=bool)
    if len(data) == 0:
        return np.zeros(0, np.int64)
    left = data[:-1]
    cut[1:] = IS_SPACE[data[1:]] & (left > 32)
    wide = np.zeros(len(data), dtype=bool)
    wide[1:] |= (left == 0xA0) | (left == 0x85)
    wide[3:] |= (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3) & (data[1:-2] >= 0x80) & (data[1:-2] <= 0x9A)
    cut &= ~wide
    cut[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=2)
def batch_tokenizer(path: str) -> BatchTokenizer:
    """The worker's tokenizer for a vocabulary file, loaded once."""
    return BatchTokenizer(path)
