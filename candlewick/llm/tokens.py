"""Token ids of whole texts, with each distinct word encoded once per worker.

A text is cut wherever white space follows something else.  Tokenizers that
split on words never build a token across such a cut, so the ids of the pieces,
put end to end, are the ids of the text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np
from tokenizers import Tokenizer

REMEMBERED_PIECES = 750_000
RUN = 64
SPACE_BYTE = "\u0120"  # how byte-level models write a space
# Unicode white space, as the tokenizers' patterns see it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD = re.compile(f"[^{SPACE}]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Python only
# Latin letters whose small form is one letter, then signs other than the apostrophe, which opens endings such as 's.
PLAIN = re.compile("([A-Za-zªµºÀ-ÖØ-öø-įı-ſ]*)([!-&(-/:-@\\[-`{-~]*)")
_shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {byte: 256 + n for n, byte in enumerate(sorted(set(range(256)).difference(_shown)))}


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition stored in a tokenizer file, to hand to tasks; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes UTF-8 texts to little-endian 32-bit ids, remembering a bounded number of pieces.

    Where the tokenizer drops white space and case, the pieces are words.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.size = self.tokenizer.get_vocab_size()
        self.ids: dict[str, bytes] = {}
        # To a byte-level model a space and plain letters are one unit, for which it can be asked directly.
        probe = self.tokenizer.encode(" Probing", add_special_tokens=False).ids
        self.byte_level = [t.id for t in self.tokenizer.model.tokenize(SPACE_BYTE + "Probing")] == probe
        # Where white space and case leave no trace, texts are words, and plain words can be asked for directly too.
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        sample = self.tokenizer.encode("\n Probé,\u3000?! ", add_special_tokens=False).ids
        self.by_word = sample == [*self._ask("probé"), *self._ask(","), *self._ask("?!")] and not any(map(PLAIN.fullmatch, added))

    def _ask(self, word: str) -> list[int]:
        """Ids of a word in small letters, from the model alone."""
        signs = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SIGNS)
        return [t.id for t in self.tokenizer.model.tokenize(signs)]

    def _learn_plain(self, words: list[str]) -> list[str]:
        """Encode the words that are letters followed by signs; returns the others."""
        known, ask, others, ends = self.ids, self._ask, [], {"": b""}
        for word in words:
            plain = PLAIN.fullmatch(word)
            if plain is None:
                others.append(word)
                continue
            letters, end = plain.groups()
            small = letters.lower()
            found = known.get(small)
            if found is None:
                ids = ask(small) if small else []
                found = pack(f"<{len(ids)}I", *ids)
            if end:
                if end not in ends:
                    ids = ask(end)
                    ends[end] = pack(f"<{len(ids)}I", *ids)
                found += ends[end]
            known[word] = found
        return others

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, those that open with white space and end in a word many at a time.

        Such pieces in a row form a text that is cut between them, so the place
        of a token tells its piece.
        """
        if self.byte_level:
            ask, others = self.tokenizer.model.tokenize, []
            for piece in pieces:
                if piece[0] == " " and piece.isascii() and piece[1:].isalpha():
                    self.ids[piece] = np.array([t.id for t in ask(SPACE_BYTE + piece[1:])], "<u4").tobytes()
                else:
                    others.append(piece)
            pieces = others
        if self.by_word:
            runs, pieces, lead = self._learn_plain(pieces), [], " "
        else:
            runs, lead = [p for p in pieces if p[0].isspace() and not p[-1].isspace()], ""
        for piece in set(pieces).difference(runs):
            self.ids[piece] = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        groups = [runs[at : at + RUN] for at in range(0, len(runs), RUN)]
        for start in range(0, len(groups), 128):
            some = groups[start : start + 128]
            joined = [lead + lead.join(group) for group in some]
            for group, found in zip(some, self.tokenizer.encode_batch(joined, add_special_tokens=False)):
                ids = np.array(found.ids, "<u4").tobytes()
                places = [first for first, _ in found.offsets]
                cuts = (4 * np.searchsorted(places, np.cumsum([0, *(len(lead + piece) for piece in group)]))).tolist()
                for piece, first, last in zip(group, cuts, cuts[1:]):
                    self.ids[piece] = ids[first:last]

    def _cut(self, text: str) -> list[str]:
        if not self.by_word:
            return PIECE.findall(text)
        return WORD.findall(text) if any(map(text.__contains__, SEPARATORS)) else text.split()

    def encode(self, texts: list[bytes | None], end_id: int) -> list[bytes]:
        """Ids of each text followed by ``end_id``; NULL is an empty text."""
        cut = [self._cut(t.decode("utf-8", "replace")) if t else [] for t in texts]
        new = set().union(*cut).difference(self.ids)
        if len(self.ids) + len(new) > REMEMBERED_PIECES:
            self.ids.clear()
            new = set().union(*cut)
        self._learn(list(new))
        end = np.array([end_id], "<u4").tobytes()
        return [b"".join(map(self.ids.__getitem__, pieces)) + end for pieces in cut]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker and tokenizer, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
