"""Token ids of whole texts by a tokenizer file that splits at white space.

The tokenizer drops white space and never merges across it, so a text's ids are
those of its words in a row. Most words of Latin script are split here by the
tokenizer's own pattern, so that each distinct part is encoded only once. All
others, and words with a special token in them, go to the library as they are.
"""

from __future__ import annotations

import functools
import json
import os
import struct

import regex
from tokenizers import Tokenizer

#: Bytes of words and ids that a worker keeps; beyond that its memory starts anew.
KEPT_BYTES = 240_000_000
#: What a kept entry takes besides its bytes.
_ENTRY = 150


def tokenizer_path(folder: str | None, name: str) -> str:
    """A vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    shown = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordIds(dict):
    """Maps a word (UTF-8 bytes) to its ids as little-endian 32-bit integers."""

    def __init__(self, library: Tokenizer):
        self.library, self.tokenize = library, library.model.tokenize
        rules = json.loads(library.to_str())
        pattern = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts_of = regex.compile(pattern).findall
        special = [regex.escape(t.content) for t in library.get_added_tokens_decoder().values()]
        #: Outside this range, and for U+0130, lower case and composed characters need the library's own rules.
        self.is_odd = regex.compile(f"[^\\x00-\u012f\u0131-\u024f]|(?i:{'|'.join(special) or '(?!)'})").search
        self.letters = byte_letters()
        self.parts: dict[str, bytes] = {}
        self.held = 0

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            # Printable ASCII stands for itself.
            letters = part if part.isascii() and part.isprintable() else "".join([self.letters[b] for b in part.encode()])
            tokens = self.tokenize(letters)
            ids = self.parts[part] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
            self.held += len(part) + len(ids) + _ENTRY
        return ids

    def whole(self, text: str) -> bytes:
        """Ids by the library alone."""
        ids = self.library.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        if self.held > KEPT_BYTES:
            self.forget()
        text = word.decode()
        ids = self[word] = self.whole(text) if self.is_odd(text) else b"".join(map(self._part, self.parts_of(text.lower())))
        self.held += len(word) + len(ids) + _ENTRY
        return ids

    def forget(self) -> None:
        """Free the kept words, as at the end of a task."""
        self.clear()
        self.parts.clear()
        self.held = 0

    def text(self, text: bytes | None) -> bytes:
        """Ids of a whole text; null counts as empty."""
        return b"".join(map(self.__getitem__, (text or b"").split()))


@functools.cache
def word_ids(path: str) -> WordIds:
    """The encoder of a tokenizers file, one per worker process.

    Raises an error for a tokenizer that keeps white space or joins words.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()

    known = WordIds(library)
    for sample in ("one two\n\tthree ", "It's 12 o'clock, d'accord? \u00c9T\u00c9 (2x)."):
        if known.whole(sample) != known.text(sample.encode()):
            raise ValueError(f"{path} does not split texts at white space and by one pattern")
    return known
