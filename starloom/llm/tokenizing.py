"""Token ids of whole texts, from a public tokenizer file.

Merging a word's bytes costs far more than looking the word up, and most words of a
corpus repeat, so each Python worker keeps the ids of the words it has seen lately and
asks the tokenizer only for new ones. Texts are cut only where the tokenizer starts a
new piece anyway: at a single space between two other characters, and where a run of
letters ends or begins. The ids are those of encoding the whole text at once. Words are
split and looked up by Arrow, each different one of a slice once; a text that may have a
special token goes to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.words import buffers

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
#: Text to encode at a time: the more, the fewer words are looked up twice.
ENCODED_BYTES = 1 << 21

_SPACES = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space at an end or beside other white space: such texts are cut by ``CUT``, not at each space.
CROWDED = rf" {_SPACES}|{_SPACES} |^ | $"
CUT = re.compile(r"(?<=\S) (?=\S)")
#: A word with the punctuation after it.
TAILED = re.compile(r"([^\W\d_]+)([.,]?)", re.UNICODE)
_LETTER, _TAIL = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
_TAIL[[*b".,"]] = True
#: Words remembered by a worker before the older half is forgotten (some 200 MB). Fewer take
#: less memory and more time: a tenth saves 100 MB and costs a third more CPU time.
REMEMBERED = 1_000_000


def _tailed(words: pa.Array) -> np.ndarray:
    """Which words end with a letter from A to Z and one full stop or comma."""
    raw, at = buffers(words)
    long = np.flatnonzero(np.diff(at) > 1)
    last = at[long + 1] - 1
    return long[_TAIL[raw[last]] & _LETTER[raw[last - 1]]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` (default: the TOKENIZER_DIR folder)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Remembering:
    """Ids, as little-endian unsigned 32-bit bytes, of words that follow a space."""

    def __init__(self, path: str, remembered: int):
        self.remembered = remembered
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.lines: dict[str, bytes] = {}  # of words after a line break, with the break
        self.heads: dict[str, bytes] = {}  # of words at the start of a text
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = {c: self._direct([c])[0] for c in ".,"}
        # Which ids begin a word after a space, or end a word if the tokenizer marks its end.
        self.suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edge[[k for t, k in vocabulary.items() if (t.endswith(self.suffix) if self.suffix else t[0] == "Ġ")]] = True

    def _direct(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _letters(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters only: one call for all, cut where a word ends."""
        if not words:
            return {}
        (found,) = self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        starts = np.flatnonzero(self.edge[ids])
        if self.suffix:
            starts = np.concatenate(([0], starts[:-1] + 1))
        if len(starts) != len(words):  # a letter that the tokenizer does not count as one
            return dict(zip(words, self._direct([" " + w for w in words])))
        raw, ends = ids.tobytes(), [*(4 * starts[1:]).tolist(), 4 * len(ids)]
        return {w: raw[a:b] for w, a, b in zip(words, (4 * starts).tolist(), ends)}

    def learn(self, words: Sequence[str]) -> list[bytes]:
        """The ids of words that each follow a space."""
        if len(self.young) > self.remembered // 2:
            self.old, self.young = self.young, {}
        if len(self.lines) > self.remembered // 8:
            self.lines = {}
        found = list(map(self.young.get, words))
        new = [k for k, ids in enumerate(found) if ids is None]
        self._learn({words[k] for k in new})
        for k in new:
            found[k] = self.young[words[k]]
        return found

    def first(self, words: Sequence[str]) -> list[bytes]:
        """The ids of words that each begin a text."""
        if len(self.heads) > self.remembered // 8:
            self.heads = {}
        new = list(set(words).difference(self.heads))
        self.heads.update(zip(new, self._direct(new)))
        return list(map(self.heads.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        young, old = self.young, self.old
        plain, tailed, broken, other = set(), [], [], []
        for w in words.difference(young):
            if (ids := old.get(w)) is not None:
                young[w] = ids
            elif w.isalpha():
                plain.add(w)
            elif m := TAILED.fullmatch(w):
                stem, tail = m.groups()
                if tail:
                    tailed.append((w, stem, tail))
                if stem not in young:
                    plain.add(stem)
            elif (at := w.find("\n")) > 0 and not w[at - 1].isspace() and not w[at + 1 : at + 2].isspace():
                broken.append((w, w[:at], w[at:]))
            else:
                other.append(w)
        young.update(self._letters(list(plain)))
        young.update((w, young[stem] + self.mark[tail]) for w, stem, tail in tailed)
        young.update(zip(other, self._direct([" " + w for w in other])))
        if broken:
            self._learn({before for _, before, _ in broken})
            new = list({after for _, _, after in broken}.difference(self.lines))
            self.lines.update(zip(new, self._direct(new)))
            young.update((w, young[before] + self.lines[after]) for w, before, after in broken)

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """The words of each text. One that may have a special token is left whole."""
        words = pc.split_pattern(texts, " ")
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token, ignore_case=True).to_numpy(zero_copy_only=False)
        odd = whole | pc.match_substring_regex(texts, CROWDED).to_numpy(zero_copy_only=False)
        if not odd.any():
            return words
        at = np.flatnonzero(odd)
        own = [[t] if w else CUT.split(t) for t, w in zip(texts.take(pa.array(at)).to_pylist(), whole[at])]
        order = np.arange(len(texts))
        order[at] = len(texts) + np.arange(len(at))
        return pa.concat_arrays([words, pa.array(own, words.type)]).take(pa.array(order))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``ids, ends``: those of text ``i`` are ``ids[ends[i]:ends[i + 1]]``. A null text
        counts as empty."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        cut = self._cut(pc.fill_null(texts.cast(pa.string()), ""))
        offsets, coded = cut.offsets.to_numpy() - cut.offsets[0].as_py(), cut.flatten().dictionary_encode()
        word = coded.indices.to_numpy().astype(np.int64)
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # A text's first word follows no space, so it has an entry of its own.
        heads = [different[k] for k in word[offsets[:-1]]]
        word[offsets[:-1]] = len(different) + np.arange(len(heads))
        if max(map(len, heads)) > 1_000:  # a text that was left whole need not be learned as a word too
            used = np.isin(np.arange(len(different)), word)
            different = [w if u else "" for w, u in zip(different, used)]
        # Punctuation after a letter is a piece of its own, so such a word needs no entry of its own.
        tails = [(k, different[k][-1]) for k in _tailed(coded.dictionary).tolist() if different[k]]
        for k, _ in tails:
            different[k] = different[k][:-1]
        found = self.learn(different)
        for k, tail in tails:
            found[k] += self.mark[tail]
        found += self.first(heads)

        length = np.fromiter(map(len, found), np.int64, len(found)) // 4
        start = np.cumsum(length) - length
        own = length[word]
        ends = np.concatenate(([0], np.cumsum(own)))
        at = np.repeat(start[word] - ends[:-1], own) + np.arange(ends[-1])
        return np.frombuffer(b"".join(found), "<u4")[at], ends[offsets]


_LOADED: dict[tuple[str, int], _Remembering] = {}


def encoder(path: str, remembered: int = REMEMBERED) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """``encode`` of the tokenizer file, which is loaded once in each Python worker. Give it a
    few megabytes of text at a time."""
    if (path, remembered) not in _LOADED:
        _LOADED[path, remembered] = _Remembering(path, remembered)
    return _LOADED[path, remembered].encode
