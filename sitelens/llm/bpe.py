"""Byte-level BPE over whole columns of text.

Texts are cut into words once per distinct word of a batch and all distinct
words are merged side by side in NumPy: every step applies, in each word, the
merge of lowest rank, which is the order the merge list prescribes. The result
equals what the ``tokenizers`` library gives for the same file.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from sitelens.llm.batches import binary_array, buffers, gather_runs

NO_RANK = np.int32(2**31 - 1)
LONG_WORD = 256  # bytes; longer words go to the library's own merge loop


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PairTable:
    """Hash table from a pair of small integers to an index, looked up in bulk."""

    def __init__(self, left, right, table: np.ndarray | None = None):
        if table is None:
            keys = self._key(np.asarray(left, np.int64), np.asarray(right, np.int64))
            bits = max(4, int(np.ceil(np.log2(max(1, len(keys)) * 4))))
            table = np.full((2, 1 << bits), -1, np.int64)
            slots = self._slot(keys, bits)
            waiting = np.arange(len(keys))
            while len(waiting):
                at = slots[waiting]
                free = table[0, at] < 0
                table[0, at[free]] = keys[waiting[free]]
                table[1, at[free]] = waiting[free]
                lost = table[1, at] != waiting
                waiting = waiting[lost]
                slots[waiting] = (slots[waiting] + 1) & ((1 << bits) - 1)
        self.table = table
        self.bits = int(np.log2(table.shape[1]))

    @staticmethod
    def _key(left, right):
        return (left << 32) | right

    @staticmethod
    def _slot(keys, bits):
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return (mixed >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair, -1 for pairs that are not in the table."""
        keys = self._key(left.astype(np.int64), right.astype(np.int64))
        at = self._slot(keys, self.bits)
        seen = self.table[0].take(at)
        out = np.where(seen == keys, self.table[1].take(at), -1)
        open_ = np.flatnonzero((seen != keys) & (seen >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & (self.table.shape[1] - 1)
            seen = self.table[0].take(at[open_])
            hit = seen == keys[open_]
            out[open_[hit]] = self.table[1].take(at[open_[hit]])
            open_ = open_[~hit & (seen >= 0)]
        return out


class Bpe:
    """A byte-level BPE vocabulary read from a ``tokenizers`` JSON file's text."""

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        spec = json.loads(source)
        model = spec["model"]
        vocab = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.lower = spec.get("normalizer") is not None
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.library = Tokenizer.from_str(source)
        letters = byte_letters()
        self.letters = letters
        self.byte_ids = np.array([vocab[c] for c in letters], np.int32)
        self.end_ids = np.array([vocab[c + self.suffix] for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.pairs = PairTable([vocab[a] for a, _ in pairs], [vocab[b] for _, b in pairs])
        self.breaks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        groups = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+" if self.lower else (
            r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|" + groups)
        self.kinds = self._kinds()

    def _kinds(self) -> np.ndarray:
        """Class of each byte in plain text: 1 letter, 2 digit, 3 mark, 4 line
        feed, 0 the inside of a letter, 9 anything that needs the full pattern."""
        kinds = np.full(256, 9, np.uint8)
        kinds[33:127] = 3
        kinds[48:58] = 2
        kinds[65:91] = kinds[97:123] = 1
        kinds[128:192] = 0
        kinds[0xC3] = 1  # the accented letters of Latin-1
        kinds[ord("'")] = kinds[ord("<")] = 9
        if not self.lower:
            kinds[10] = 4
        return kinds

    def split(self, text: str) -> list[str | int]:
        """Words of any text by the full pattern; special tokens as their ids."""
        out: list[str | int] = []
        for part in self.breaks.split(text):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                if self.lower:
                    part = "".join(c.lower() for c in unicodedata.normalize("NFC", part))
                out += self.words.findall(part)
        return out

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each word (bytes, already cut): flat ids and offsets."""
        flat, off = buffers(words)
        lengths = np.diff(off)
        counts = np.zeros(len(lengths), np.int64)
        parts = []
        low = 0
        for high in (4, 8, 12, 16, 24, 40, 80, LONG_WORD):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            low = high
            for at in range(0, len(rows), 20_000):
                some = rows[at:at + 20_000]
                ids = self._merge_block(flat, off[some], lengths[some], high)
                alive = ids >= 0
                counts[some] = alive.sum(1)
                parts.append((some, ids[alive]))
        for row in np.flatnonzero(lengths > LONG_WORD):
            word = "".join(self.letters[b] for b in flat[off[row]:off[row + 1]])
            ids = [t.id for t in self.library.model.tokenize(word)]
            counts[row] = len(ids)
            parts.append((np.array([row]), np.array(ids, np.int32)))
        ends = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=ends[1:])
        out = np.empty(ends[-1], np.int32)
        for rows, ids in parts:
            n = counts[rows]
            first = np.cumsum(n) - n
            out[np.repeat(ends[rows] - first, n) + np.arange(len(ids))] = ids
        return out, ends

    def _merge_block(self, flat, starts, lengths, width):
        cols = np.arange(width)
        inside = cols < lengths[:, None]
        raw = flat[np.minimum(starts[:, None] + cols, len(flat) - 1)]
        ids = np.where(inside, self.byte_ids[raw], -1).astype(np.int32)
        rows = np.arange(len(ids))
        ids[rows, lengths - 1] = self.end_ids[raw[rows, lengths - 1]]
        rank = np.full(ids.shape, NO_RANK, np.int32)
        both = inside[:, 1:]
        found = self.pairs.find(ids[:, :-1][both], ids[:, 1:][both])
        rank[:, :-1][both] = np.where(found < 0, NO_RANK, found)
        # one row per word; cells are linked so that merged symbols are skipped
        after = np.tile(np.arange(1, width + 1), (len(ids), 1)).ravel()
        before = np.tile(np.arange(-1, width - 1), (len(ids), 1)).ravel()
        flat_ids, flat_rank = ids.ravel(), rank.ravel()
        while len(rows):
            best = rank[rows].argmin(1)
            cell = rows * width + best
            order = flat_rank[cell]
            live = order < NO_RANK
            rows, cell, order = rows[live], cell[live], order[live]
            base = rows * width
            gone = base + after[cell]
            new = self.merged[order]
            flat_ids[cell] = new
            flat_ids[gone] = -1
            flat_rank[gone] = NO_RANK
            follow = after[gone]
            after[cell] = follow
            here = np.flatnonzero(follow < width)
            there = base[here] + follow[here]
            before[there] = cell[here] - base[here]
            flat_rank[cell] = NO_RANK
            here, there = here[flat_ids[there] >= 0], there[flat_ids[there] >= 0]
            found = self.pairs.find(new[here], flat_ids[there])
            flat_rank[cell[here]] = np.where(found < 0, NO_RANK, found)
            here = np.flatnonzero(before[cell] >= 0)
            there = base[here] + before[cell[here]]
            found = self.pairs.find(flat_ids[there], new[here])
            flat_rank[there] = np.where(found < 0, NO_RANK, found)
        return ids

    def encode(self, texts: pa.Array, lookup=None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts: flat ids and one offset per text.

        ``lookup`` may know some words already: given a binary array of words
        it returns their flat ids, offsets and a mask of the words it knew.
        """
        if not len(texts):
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        chunks = (pc.ascii_split_whitespace(texts) if self.lower
                  else pc.split_pattern(texts, " "))
        bounds = np.asarray(chunks.offsets).astype(np.int64)
        bounds = bounds - bounds[0]
        pieces = chunks.flatten()
        first = np.zeros(len(pieces), bool)
        first[bounds[:-1]] = True
        coded = pieces.dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        known = coded.dictionary.cast(pa.large_string())
        if not self.lower:  # every chunk but a text's first begins with its space
            heads, where = np.unique(codes[first], return_inverse=True)
            codes[first] = len(known) + where
            empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
            spaced = pc.binary_join_element_wise(empty, known, space)
            known = pa.concat_arrays([spaced, known.take(pa.array(heads))])
        plain, cut, odd = self._cut(known)
        if not self.lower:
            # white space that is not one single space or line feed between
            # words binds across chunks: such texts take the full pattern whole
            whole = np.add.reduceat(odd[codes], bounds[:-1]) > 0
        else:
            whole = np.zeros(len(texts), bool)
            # white space is dropped here, so a chunk never depends on the next
        slow_chunks = np.flatnonzero(odd) if self.lower else np.zeros(0, np.int64)
        words, extra = [plain], []
        for text in [*known.take(pa.array(slow_chunks)).to_pylist(),
                     *texts.take(pa.array(np.flatnonzero(whole))).to_pylist()]:
            extra.append(self.split(text))
        strings = [w.encode() if isinstance(w, str) else b"" for part in extra for w in part]
        words.append(pa.array(strings, pa.large_binary()))
        all_words = pa.concat_arrays(words).dictionary_encode()
        ids, ends = self._ids(all_words.dictionary, lookup)
        ids, ends = gather_runs(ids, ends, all_words.indices.to_numpy().astype(np.int64))
        if extra:  # special tokens stand as single ids
            given = [(i, w) for i, w in enumerate(w for part in extra for w in part)
                     if not isinstance(w, str)]
            if given:
                at = np.array([len(plain) + i for i, _ in given])
                ids = np.insert(ids, ends[at], np.array([w for _, w in given], np.int32))
                grow = np.zeros(len(ends), np.int64)
                np.add.at(grow, at + 1, 1)
                ends = ends + np.cumsum(grow)
        # ids per chunk, then per text
        spans = np.concatenate([cut, len(plain) + np.cumsum([len(p) for p in extra],
                                                            dtype=np.int64)])
        chunk_ends = ends[spans]
        n = len(known)
        if self.lower:
            codes = np.where(odd[codes], n + np.searchsorted(slow_chunks, codes), codes)
            return _per_text(ids, chunk_ends, codes, bounds)
        keep = ~np.repeat(whole, np.diff(bounds)) | first
        codes = np.where(np.repeat(whole, np.diff(bounds)),
                         n + np.repeat(np.cumsum(whole) - 1, np.diff(bounds)), codes)
        sizes = np.where(whole, 1, np.diff(bounds))
        return _per_text(ids, chunk_ends, codes[keep], np.concatenate([[0], np.cumsum(sizes)]))

    def _ids(self, words: pa.Array, lookup):
        if lookup is None:
            return self.merge(words)
        known_ids, known_ends, known = lookup(words)
        rest = np.flatnonzero(~known)
        ids, ends = self.merge(words.take(pa.array(rest)))
        order = np.arange(len(words))
        order[rest] = len(words) + np.arange(len(rest))
        return gather_runs(np.concatenate([known_ids, ids]),
                           np.concatenate([known_ends, known_ends[-1] + ends[1:]]), order)

    def _cut(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Words of plain chunks, the word offset of each chunk, odd chunks.

        Plain chunks hold ASCII and Latin-1 letters, digits and marks; a word
        ends where the class of character changes. Odd chunks get no words.
        """
        flat, off = buffers(chunks)
        kinds = self.kinds[flat]
        start = off[:-1]
        sizes = np.diff(off)
        full = sizes > 0
        if not self.lower:
            lead = start[sizes > 1]
            lead = lead[flat[lead] == 32]
            kinds[lead] = 0  # the leading space joins the word after it
        odd = np.zeros(len(chunks), bool)
        strange = kinds == 9
        # of the letters in this block, the signs for times and divided by are marks
        strange[1:] |= (flat[:-1] == 0xC3) & ((flat[1:] == 0x97) | (flat[1:] == 0xB7))
        owner = np.searchsorted(off, np.flatnonzero(strange), "right") - 1
        odd[owner] = True
        if not self.lower:
            bare = sizes - (flat[np.minimum(start, max(0, len(flat) - 1))] == 32) * full
            odd |= bare == 0
            feeds = np.flatnonzero(kinds == 4)
            near = np.zeros(len(flat) + 1, bool)
            near[off[:-1]] = True
            spaced = start[full][flat[start[full]] == 32]
            near[spaced + 1] = True
            last = np.zeros(len(flat) + 1, bool)
            last[off] = True
            edge = near[feeds] | last[feeds + 1]
            edge |= (kinds[np.maximum(feeds - 1, 0)] == 4) & ~near[feeds]
            odd[np.searchsorted(off, feeds[edge], "right") - 1] = True
        if not len(flat):
            return pa.array([], pa.large_binary()), np.zeros(len(chunks) + 1, np.int64), odd
        # carry a letter's class over its inner bytes and a space's over nothing
        at = np.where(kinds > 0, np.arange(len(flat)), 0)
        np.maximum.accumulate(at, out=at)
        group = kinds[at]
        if not self.lower and len(lead):
            group[lead] = kinds[lead + 1]
        begins = np.ones(len(flat), bool)
        begins[1:] = group[1:] != group[:-1]
        if self.lower:
            begins |= (group == 2)
            begins &= (flat < 128) | (flat >= 192) | ~np.isin(group, (1, 2))
        begins[start[full]] = True
        if not self.lower and len(lead):
            begins[lead + 1] = False
        keep = ~odd[np.repeat(np.arange(len(chunks)), sizes)]
        begins &= keep
        marks = np.flatnonzero(begins)
        kept = np.cumsum(keep)
        words_off = np.concatenate([kept[marks] - 1, kept[-1:]])
        body = flat[keep]
        if self.lower:
            upper = (body >= 65) & (body <= 90)
            body = body + (upper * 32).astype(np.uint8)
            # capital accented letters lie 32 below their small forms
            big = np.zeros(len(body), bool)
            big[1:] = (body[:-1] == 0xC3) & (body[1:] >= 0x80) & (body[1:] <= 0x9E)
            body = body + (big * 32).astype(np.uint8)
        per_chunk = np.searchsorted(marks, off)
        return binary_array(body, words_off), per_chunk, odd


def _per_text(ids, ends, codes, bounds):
    out, per_chunk = gather_runs(ids, ends, codes)
    return out, per_chunk[bounds]


@lru_cache(maxsize=4)
def load(source: str) -> Bpe:
    """The vocabulary of a tokenizer file's text, built once per process."""
    return Bpe(source)
