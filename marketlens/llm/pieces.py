"""Exact tokenizer output for whole texts from a memo of their space-separated pieces.

The tokenizers used here split a text into words before they merge bytes, and a boundary
always lies before a single space that is followed by a visible character. So the tokens
of a text are the tokens of its pieces, cut at those spaces, one after another, and a
piece seen before costs one dictionary lookup instead of another run of the merges.

Most unseen pieces consist of plain Latin characters. Those are merged by ``tiktoken``
with the ranks that the tokenizer's own file lists, which gives the same ids several
times faster; every other piece goes to the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: A text in which some white space follows a space is cut by pattern instead of by split().
_RUN = re.compile(r" \s| $")
_CUT = re.compile(r" (?=\S)")
#: Line feeds and visible characters below the combining marks: no normal form changes them.
_PLAIN = re.compile("[\n!-~¡-¬®-ɏ]+")
#: How byte-level tokenizers split words; the second kind marks word ends and drops spaces.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ENDED_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_END = "\0"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in order.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class RankedMerges:
    """The merges of a tokenizer file, run by ``tiktoken`` over many plain pieces at once."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        alphabet = byte_alphabet()
        ranks = {}
        for token, rank in model["vocab"].items():
            ended = bool(self.suffix) and token.endswith(self.suffix)
            body = token[: -len(self.suffix)] if ended else token
            if all(c in alphabet for c in body):
                ranks[bytes(alphabet[c] for c in body) + _END.encode() * ended] = rank
        pattern = rf"[^{_END}]+{_END}" if self.suffix else _WORDS
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.opens[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self.closes = np.zeros_like(self.opens)
        self.closes[[rank for token, rank in ranks.items() if token.endswith(_END.encode()) and len(token) > 1]] = True

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and where each piece begins and ends among them."""
        if not self.suffix:
            ids = np.array(self.encoding.encode_ordinary(" " + " ".join(pieces)), dtype="<u4")
            return ids, np.append(np.flatnonzero(self.opens[ids]), len(ids))
        words = [_ENDED_WORDS.findall(p.lower()) for p in pieces]
        ids = np.array(self.encoding.encode_ordinary("".join(w + _END for ws in words for w in ws)), dtype="<u4")
        ends = np.append(0, np.flatnonzero(self.closes[ids]) + 1)
        return ids, ends[np.append(0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words))))]


class PieceMemo(dict):
    """Maps a piece (without its leading space) to what ``keep`` makes of its token ids.

    It starts afresh beyond ``limit`` pieces, so its memory is bounded.
    """

    def __init__(self, tokenizer_json: str, keep: Callable[[np.ndarray], object], limit: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = RankedMerges(tokenizer_json)
        self.keep = keep
        self.limit = limit

    def whole(self, text: str) -> object:
        """What ``keep`` makes of a text encoded on its own by the ``tokenizers`` library."""
        return self.keep(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4"))

    def pieces(self, text: str) -> list[str] | None:
        """The text cut before each single space; None if it names a special token.

        Special tokens are matched before words are, so such a text is encoded whole.
        """
        if any(s in text for s in self.special):
            return None
        return _CUT.split(text) if _RUN.search(text) else text.split(" ")

    def look_up(self, pieces: Iterable[str]) -> None:
        """Encode the pieces not seen yet, so that all of ``pieces`` are in the memo."""
        pieces = set(pieces)
        missing = [p for p in pieces if p not in self]
        if len(self) + len(missing) > self.limit:
            self.clear()
            missing = list(pieces)
        plain = [p for p in missing if _PLAIN.fullmatch(p)]
        for at in range(0, len(plain), 20_000):
            part = plain[at : at + 20_000]
            ids, cuts = self.merges.encode(part)
            self.update(zip(part, map(self.keep, map(ids.__getitem__, map(slice, cuts[:-1].tolist(), cuts[1:].tolist())))))
        self.update((p, self.whole(" " + p)) for p in missing if p not in self)


_memos: dict[tuple, PieceMemo] = {}


def memo(tokenizer_json: str, keep: Callable[[np.ndarray], object], limit: int = 1_000_000) -> PieceMemo:
    """This Python worker's memo for a tokenizer, shared by the tasks that run in it.

    It stays in memory as long as the worker, so take a lower ``limit`` where other work follows.
    """
    key = (hash(tokenizer_json), keep.__name__)
    if key not in _memos:
        _memos[key] = PieceMemo(tokenizer_json, keep, limit)
    _memos[key].limit = limit
    return _memos[key]
