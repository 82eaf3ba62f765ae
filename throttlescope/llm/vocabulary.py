"""Byte-pair vocabularies read from a tokenizer file, and the split of a text into separately encoded words.

Both tokenizer operators rely on one fact: a byte-pair encoder never merges across the words that
its split pattern makes, so a text's encoding is the sequence of its words' encodings. Texts of
Latin letters are split here with a fast pattern; all others by the tokenizer file's own rules.
"""

from __future__ import annotations

import re

#: Characters whose class no Unicode version changes: Latin letters, digits and signs, and common punctuation.
LETTERS, NUMBERS, SPACES = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
_UNUSUAL = re.compile("[^\0-įı-ɏ‐-‧€]")
#: Marks words that are already in byte letters; a private-use character, so no other word starts with it.
_AS_IS = "\ue000"
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Split patterns by the kind of vocabulary: with the blank before a word, or with blanks left out.
PATTERNS = {
    "blank_before": re.compile(rf"{_CONTRACTIONS}| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"),
    "no_blanks": re.compile(rf"{_CONTRACTIONS}|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+"),
}


def _byte_letters() -> dict[int, str]:
    """The letters that stand for the 256 bytes in byte-level vocabularies: printable bytes for themselves, others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class Vocabulary:
    """A byte-level byte-pair tokenizer, from the text of its file for the ``tokenizers`` library."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self._specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.lower = self.tokenizer.normalizer is not None
        self.pattern = PATTERNS["no_blanks" if self.lower else "blank_before"]

    @staticmethod
    def letters(word: str) -> str:
        """A word in the vocabulary's byte letters."""
        return word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(BYTE_LETTERS)

    def words(self, text: str) -> list[str]:
        """The text's words in the order in which they are encoded; a special token's string is a word of its own."""
        if any(s in text for s in self.special):
            parts = self._specials.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if _UNUSUAL.search(text):
            if self.tokenizer.normalizer:
                text = self.tokenizer.normalizer.normalize_str(text)
            return [_AS_IS + w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.pattern.findall(text.lower() if self.lower else text)

    def model_text(self, word: str) -> str:
        """A word of :meth:`words` as the model reads it."""
        return word[1:] if word[:1] == _AS_IS else self.letters(word)


def broadcast_vocabulary(spark, path: str):
    """The tokenizer file's text as a broadcast variable: executors need no copy of the file, whose size is that of one vocabulary."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
