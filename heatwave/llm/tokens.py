"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-pair encoding works word by word: a token never reaches across a single
space between two visible characters, or from a visible character into a line
break.  Texts are therefore cut there, and the library encodes only words that
a worker has not met lately.  Texts in which a space stands beside other white
space are encoded in one piece.
"""

from __future__ import annotations

import os
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heatwave.llm.text import kept

MAX_WORDS = 1_000_000
_WHITE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
UNEVEN_SPACE = f" {_WHITE}|{_WHITE} |^ | $"
LINE_END = _WHITE.replace("[", "([^") + ")\n"
#: Letters that stay letters in every normal form, and marks that are tokens of their own after them.
LETTERS = frozenset("".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)])))
MARKS = frozenset(".,;:!?")
SPELLED = re.compile(f" ?[{''.join(sorted(LETTERS))}]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def gathered(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``pool[start:start + length]`` end to end."""
    total = int(lengths.sum())
    if not total:
        return pool[:0]
    ends = np.cumsum(lengths)
    return pool[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]


class WordEncoder:
    """Encodes texts with the tokenizer file at ``path``.

    Words met before are taken from a pool that is started afresh once it
    holds ``max_words``, which bounds a worker's memory.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        added = sorted((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special)
        self.mark_id, self.mark = added[-1] if added else (None, None)
        self.model = self.tokenizer.model
        self.letters = {ord(c): self._prepared(c) for c in LETTERS | {" "}}
        self._forget()

    def _prepared(self, text: str) -> str:
        """``text`` as the model sees it."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        end = int(self.ends[-1])
        total = end + len(ids)
        if total > len(self.pool):
            self.pool = np.concatenate([self.pool[:end], np.zeros(total * 2 - end, np.int32)])
        self.pool[end:total] = ids
        self.ends = np.concatenate([self.ends, end + np.cumsum(lengths)])

    def _learn(self, words: list[str]) -> None:
        """Encode new words.  A mark that ends a word is a token of its own, so
        such a word takes its ids from the word without it."""
        ended = [w for w in words if w[-1:] in MARKS and w[-2:-1] in LETTERS]
        stems, marks = [w[:-1] for w in ended], [w[-1] for w in ended]
        alone = dict.fromkeys(words)
        for word in ended:
            del alone[word]
        alone.update(dict.fromkeys(stems + marks))
        self._encode_words([w for w in alone if w not in self.known])
        if ended:
            place = np.fromiter((self.known[w] for pair in zip(stems, marks) for w in pair), np.int64, 2 * len(ended))
            lengths = np.diff(self.ends)[place]
            self._add(ended, gathered(self.pool, self.ends[place], lengths), lengths.reshape(-1, 2).sum(axis=1))

    def _encode_words(self, words: list[str]) -> None:
        """Encode words.  Those of letters alone go to the model letter by letter
        as it sees them, the rest in small groups with a special token between
        them.  Words that could hold part of that token stand alone."""
        spelled = [w for w in words if SPELLED.fullmatch(w)]
        if spelled:
            ids, ends = [], [0]
            for word in spelled:
                ids += [t.id for t in self.model.tokenize(word.translate(self.letters))]
                ends.append(len(ids))
            self._add(spelled, np.array(ids, np.int32), np.diff(ends))
            words = [w for w in words if w not in self.known]
        joined = [bool(self.mark) and self.mark[0] not in w for w in words]
        plain = [w for w, j in zip(words, joined) if j]
        for i in range(0, len(plain), 25_000):
            part = plain[i:i + 25_000]
            groups = [self.mark.join(part[k:k + 25]) for k in range(0, len(part), 25)]
            found = self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)
            ids = np.array([i for group in found for i in (*group.ids, self.mark_id)], np.int32)
            marks = np.flatnonzero(ids == self.mark_id)
            self._add(part, ids[ids != self.mark_id], np.diff(marks, prepend=-1) - 1)
        for word, j in zip(words, joined):
            if not j:
                ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.int32)
                self._add([word], ids, np.array([len(ids)]))

    def _places(self, words: list[str]) -> np.ndarray:
        """Number of each word in the pool; new words are encoded."""
        place = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(place < 0)
        if len(missing):
            new = [words[i] for i in missing.tolist()]
            self._learn(list(dict.fromkeys(new)))
            place[missing] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        return place

    def _joined(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pool's words at ``place`` end to end, and where each word's begin and end."""
        size = pa.py_buffer(self.ends * self.pool.itemsize)
        pool = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.ends) - 1, [None, size, pa.py_buffer(self.pool)])
        _, ends, ids = pool.take(pa.array(place)).buffers()
        ends = np.frombuffer(ends, np.int64)[:len(place) + 1] // self.pool.itemsize
        return np.frombuffer(ids, np.int32)[:ends[-1]], ends

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end (int32), and ``n + 1`` offsets; null
        counts as empty."""
        if len(self.known) > self.max_words:
            self._forget()
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not len(texts):
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        whole = np.asarray(pc.match_substring_regex(texts, UNEVEN_SPACE))
        lines = pc.replace_substring_regex(pc.if_else(pa.array(whole), "", texts), LINE_END, "\\1 \n")
        parts = pc.split_pattern(lines, " ")
        at = np.asarray(parts.offsets)
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        place = self._places([w if w[:1] == "\n" else " " + w for w in words])[np.asarray(coded.indices)]
        first = at[:-1]
        opening = parts.flatten().take(pa.array(first)).to_pylist()
        for i in np.flatnonzero(whole):
            opening[i] = texts[int(i)].as_py()
        place[first] = self._places(opening)
        ids, word_ends = self._joined(place)
        return ids, word_ends[at]


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for ``path``; made once and kept between a stage's tasks."""
    return kept(path, lambda: WordEncoder(path))


def encoded(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text followed by ``end_id``, and ``n + 1`` offsets."""
    ids, offsets = encoder(path).encode(texts)
    out = np.full(len(ids) + len(texts), end_id, np.int32)
    keep = np.ones(len(out), bool)
    ends = offsets + np.arange(len(offsets))
    keep[ends[1:] - 1] = False
    out[keep] = ids
    return out, ends
