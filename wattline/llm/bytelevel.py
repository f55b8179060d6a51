"""Byte-level BPE vocabularies: loading a tokenizer file, and splitting texts into
pre-tokens with numpy.

The split follows the tokenizers library: a contraction ('s 't 're 've 'm 'll 'd), or an
optional space and a run of letters, of numbers or of other characters, or white space
without the last character before a word.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattline.llm.words import span_hashes, text_blocks, text_bytes

SPACE, LETTER, NUMBER, OTHER = range(4)
_POINTS = 0x110000


def _byte_of_character() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary: printable Latin-1
    characters for themselves, the other bytes in order from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def character_classes(pre_tokenizer) -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER per code point, as the installed library has them.

    Letters and numbers newer than Python's Unicode tables are put to the library.
    """
    import regex

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, _POINTS)]))
    classes = np.full(_POINTS, OTHER, np.uint8)
    classes[[ord(c) for c in regex.findall(r"\p{White_Space}", every)]] = SPACE
    for kind, pattern, marker in ((LETTER, r"\p{L}", "a"), (NUMBER, r"\p{N}", "1")):
        found = regex.findall(pattern, every)
        new = [c for c in found if unicodedata.category(c) == "Cn"]
        line = "\n".join(marker + c for c in new)
        joined = {first for _, (first, last) in pre_tokenizer.pre_tokenize_str(line) if last - first == 2}
        late = {c for i, c in enumerate(new) if 3 * i not in joined}
        classes[[ord(c) for c in found if c not in late]] = kind
    return classes


@dataclass
class ByteLevelBpe:
    """What encoding and decoding need from a tokenizer file. A few MB, whatever the corpus."""
    token_bytes: list[bytes]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merges: np.ndarray
    specials: dict[str, int]
    classes: np.ndarray = field(repr=False)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of token ids; -1 where the pair never merges."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)


def load_byte_level(path: str) -> ByteLevelBpe:
    """Reads a byte-level BPE file of the tokenizers library.

    Raises ValueError for other kinds of tokenizer, and for merges that are not in the
    order in which their parts came to be.
    """
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = all(not t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
    if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True) or spec["normalizer"] or model.get("ignore_merges")
            or model.get("dropout") or not plain):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    byte_of = _byte_of_character()
    vocab = model["vocab"]
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    token_bytes = [b""] * (max([*vocab.values(), *specials.values()]) + 1)
    for token, i in vocab.items():
        token_bytes[i] = bytes(byte_of[c] for c in token)
    for token, i in specials.items():
        token_bytes[i] = token.encode()
    byte_ids = np.zeros(256, np.int32)
    for character, byte in byte_of.items():
        byte_ids[byte] = vocab[character]
    pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
    merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64).reshape(-1, 3)
    made_at = np.full(len(token_bytes), -1)
    made_at[merges[::-1, 2]] = np.arange(len(merges))[::-1]
    if (np.maximum(made_at[merges[:, 0]], made_at[merges[:, 1]]) >= np.arange(len(merges))).any():
        raise ValueError(f"{path} merges a token before it is made")
    keys = (merges[:, 0] << 32) | merges[:, 1]
    order = np.argsort(keys, kind="stable")
    return ByteLevelBpe(token_bytes, byte_ids, keys[order], order.astype(np.int64), merges, specials,
                        character_classes(Tokenizer.from_file(path).pre_tokenizer))


def code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code points of the characters of two to four UTF-8 bytes that begin at ``at``."""
    last = len(data) - 1
    b0, b1, b2, b3 = (data[np.minimum(at + i, last)].astype(np.uint32) & m for i, m in enumerate((0xFF, 0x3F, 0x3F, 0x3F)))
    return np.where(b0 < 0xE0, (b0 & 0x1F) << 6 | b1,
                    np.where(b0 < 0xF0, (b0 & 0x0F) << 12 | b1 << 6 | b2, (b0 & 0x07) << 18 | b1 << 12 | b2 << 6 | b3))


def _classes_of(data: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of the character that each UTF-8 byte belongs to, and where characters start."""
    kinds, leads = classes[data], np.ones(len(data), bool)
    high = np.flatnonzero(data >= 0x80)
    if len(high):
        leads[high] = data[high] >= 0xC0
        at = high[leads[high]]
        kinds[at] = classes[code_points(data, at)]
        rest = high[~leads[high]]
        kinds[rest] = kinds[at[np.searchsorted(at, rest) - 1]]
    return kinds, leads


def split_points(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Offsets at which the pre-tokens of texts ``data[bounds[i]:bounds[i + 1]]`` start."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    kinds, leads = _classes_of(data, classes)
    text_starts = np.zeros(n + 1, bool)
    text_starts[bounds] = True
    starts = text_starts[:n].copy()
    starts[1:] |= leads[1:] & (kinds[1:] != kinds[:-1])
    # The last white space character before a word stands alone, or joins the word if it is a space.
    words = np.flatnonzero(starts & (kinds != SPACE) & ~text_starts[:n])
    words = words[kinds[words - 1] == SPACE]
    last = words - 1
    while (inside := ~leads[last]).any():
        last = last - inside
    starts[last] = True
    starts[words[data[last] == 0x20]] = False
    # Contractions take one or two letters from the word after an apostrophe.
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    quotes = np.flatnonzero((data == 0x27) & starts)
    first, second = padded[quotes + 1], padded[quotes + 2]
    text_end = bounds[np.searchsorted(bounds, quotes, "right")]
    short = np.isin(first, list(b"stmd")) & (quotes + 1 < text_end)
    long = (((first == ord("r")) | (first == ord("v"))) & (second == ord("e"))
            | (first == ord("l")) & (second == ord("l"))) & (quotes + 2 < text_end)
    for taken, letters in ((quotes[short], 1), (quotes[long], 2)):
        starts[taken + 1] = False
        after = taken + 1 + letters
        starts[after[after < n]] = True
    return np.flatnonzero(starts)


@dataclass
class PreTokens:
    """Pre-tokens of a run of texts: the distinct ones, and which of them stand where."""
    text_splits: np.ndarray
    codes: np.ndarray
    word_bytes: np.ndarray
    word_bounds: np.ndarray
    word_hashes: np.ndarray


def pre_tokens(texts: pa.Array, classes: np.ndarray) -> PreTokens:
    """Splits texts and finds the distinct pre-tokens."""
    return distinct_words(texts, lambda data, bounds: split_points(data, bounds, classes))


def distinct_words(texts: pa.Array, starts_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> PreTokens:
    """Splits texts where ``starts_of`` (their bytes, their bounds) says, and finds the distinct
    pieces by a 64-bit hash of their bytes."""
    import pandas as pd

    data, ends = text_bytes(texts)
    hashes, starts, stops, splits = [], [], [], [np.zeros(1, np.int64)]
    total = 0
    for first, last in text_blocks(ends):
        block = data[ends[first]:ends[last]]
        bounds = ends[first:last + 1] - ends[first]
        at = starts_of(block, bounds)
        stop = np.append(at[1:], len(block)) if len(at) else at
        hashes.append(span_hashes(block, at, stop))
        starts.append(at + ends[first])
        stops.append(stop + ends[first])
        splits.append(np.searchsorted(at, bounds[1:]) + total)
        total += len(at)
    if not total:
        none = np.zeros(0, np.int64)
        return PreTokens(np.concatenate(splits), none, np.zeros(0, np.uint8), np.zeros(1, np.int64), none.astype(np.uint64))
    codes, distinct = pd.factorize(np.concatenate(hashes))
    example = np.empty(len(distinct), np.int64)
    example[codes[::-1]] = np.arange(total)[::-1]
    start, stop = np.concatenate(starts)[example], np.concatenate(stops)[example]
    bounds = np.concatenate([[0], np.cumsum(stop - start)])
    word_bytes = data[np.repeat(start - bounds[:-1], stop - start) + np.arange(bounds[-1])]
    return PreTokens(np.concatenate(splits), codes, word_bytes, bounds, distinct)


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, of about ``max_bytes`` or one text each."""
    _, ends = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1, first + 1)
        yield texts.slice(first, last - first)
        first = last


def split_specials(texts: pa.Array, specials: dict[str, int]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cuts texts at the special strings inside them.

    Returns the pieces, the text that each belongs to, and the id of pieces that are
    special strings (-1: ordinary text).
    """
    texts = texts.fill_null("")
    held = np.zeros(len(texts), bool)
    for special in specials:
        held |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
    if not held.any():
        return texts, np.arange(len(texts)), np.full(len(texts), -1)
    longest = sorted(specials, key=len, reverse=True)
    pattern = re.compile("(" + "|".join(map(re.escape, longest)) + ")")
    pieces, owners, ids = [], [], []
    for i, text in enumerate(texts.to_pylist()):
        parts = pattern.split(text) if held[i] else [text]
        pieces += parts
        owners += [i] * len(parts)
        ids += [-1 if k % 2 == 0 else specials[p] for k, p in enumerate(parts)]
    return pa.array(pieces, pa.large_string()), np.array(owners), np.array(ids)
