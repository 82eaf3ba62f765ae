"""Byte-pair encoding and decoding of whole texts, with long ones encoded in parallel by tree concatenation.

A text longer than ``PIECE_CHARS`` is cut into pieces that separate tasks encode. Where a cut went
through a word, the two encodings are joined: a window around the join is encoded anew and grown
until its outer tokens are those of both sides. All neighbouring tokens are then pairs that the
encoder itself would make, which only the encoding of the whole word satisfies. Very long words
within one piece are encoded the same way, half by half.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column, map_text, pieces, without
from .vocabulary import Vocabulary, broadcast_vocabulary

PIECE_CHARS = 16_384
WORD_LETTERS = 2_048
#: Words whose encoding a task remembers; beyond that it starts to remember anew.
REMEMBERED_WORDS = 200_000


class Encoder(dict):
    """From a word to the bytes of its token ids (32 bits each); words are encoded when first met."""

    def __init__(self, vocabulary: Vocabulary, word_letters: int = WORD_LETTERS):
        self.vocabulary, self.word_letters = vocabulary, word_letters
        self.model = vocabulary.model
        self.end = getattr(self.model, "end_of_word_suffix", None) or ""
        self.by_id: dict[int, str] = {}
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.update({word: array("i", [i]).tobytes() for word, i in self.vocabulary.special.items()})

    def __missing__(self, word: str) -> bytes:
        self[word] = found = array("i", self.word(self.vocabulary.model_text(word))).tobytes()
        return found

    def text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.vocabulary.words(text))) if text else b""

    def word(self, letters: str) -> list[int]:
        """The ids of one word; halves of long words are encoded apart and joined."""
        if len(letters) <= self.word_letters:
            return [t.id for t in self.model.tokenize(letters)]
        half = len(letters) // 2
        return self.join(self.word(letters[:half]), self.word(letters[half:]))

    def letters(self, token: int) -> str:
        """A token's text without the mark for the end of a word."""
        if token not in self.by_id:
            self.by_id[token] = self.model.id_to_token(token)
        found = self.by_id[token]
        return found[: -len(self.end)] if self.end and found.endswith(self.end) else found

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of a word from those of its two parts.

        The last token of ``left`` and, unless the window reaches the end of ``right``, the last of the window
        were encoded as if the word ended there, so neither counts as agreement.
        """
        reach = 4
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            head, tail = left[a:], right[:b]
            window = [t.id for t in self.model.tokenize("".join(map(self.letters, head + tail)))]
            begins = lambda ids: np.cumsum([0, *(len(self.letters(t)) for t in ids)])
            old, new = begins(head + tail), begins(window)
            at = {int(s): i for i, s in enumerate(new[:-1])}
            first = 0 if a == 0 else next((i for i in range(len(head) - 1) if (j := at.get(int(old[i]))) is not None and window[j] == head[i]), None)
            if b == len(right):
                last = len(right)
            else:
                last = next((i for i in range(b - 1) if (j := at.get(int(old[len(head) + i]))) is not None and j < len(window) - 1 and window[j] == tail[i]), None)
            if first is not None and last is not None:
                start = at[int(old[first])]
                stop = at[int(old[len(head) + last])] if b < len(right) else len(window)
                return left[: a + first] + window[start:stop] + right[last:]
            reach *= 2

    def join_pieces(self, parts: list[tuple[bool, list[int]]]) -> list[int]:
        """Joins the encodings of a text's pieces two by two; each comes with whether it continues a word."""
        if len(parts) == 1:
            return parts[0][1]
        half = len(parts) // 2
        left, right = self.join_pieces(parts[:half]), self.join_pieces(parts[half:])
        if not parts[half][0] or not left or not right:
            return left + right
        a, b = self.last_word(left), self.first_word(right)
        return left[:a] + self.join(left[a:], right[:b]) + right[b:]

    def ends_word(self, token: int) -> bool:
        return self.model.id_to_token(token).endswith(self.end)

    def last_word(self, ids: list[int]) -> int:
        at = len(ids) - 1
        while at and not self.ends_word(ids[at - 1]):
            at -= 1
        return at

    def first_word(self, ids: list[int]) -> int:
        return next((i + 1 for i, t in enumerate(ids) if self.ends_word(t)), len(ids))


@lru_cache(1)
def encoder_of(content: str) -> Encoder:
    """The encoder of a vocabulary; a Python worker keeps it, with the words it remembers, from task to task."""
    return Encoder(Vocabulary(content))


def _lists(parts: list[bytes]) -> pa.Array:
    """Arrow lists of 32-bit ids from the bytes of each."""
    offsets = np.cumsum([0, *map(len, parts)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(parts))]))


def encode(texts: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Replaces the text column by ``ids``, the tokens that the ``tokenizers`` library gives for the whole text.

    ``vocabulary`` is the path of a byte-level byte-pair tokenizer file that marks the ends of words. Neither begin nor end tokens
    are added. A null or empty text has no tokens; repeated rows stay; other columns are kept, but for one named as ``ids``.
    """
    content = broadcast_vocabulary(texts.sparkSession, vocabulary)

    def encoder() -> Callable[[pa.Array], list]:
        found = encoder_of(content.value)

        def compute(texts: pa.Array) -> list:
            if len(found) > REMEMBERED_WORDS:
                found.forget()
            return [_lists([found.text(t) for t in texts.to_pylist()])]
        return compute

    def joiner(batches):
        found = encoder_of(content.value)
        for batch in batches:
            parts = [array("i", found.join_pieces([(p["continues"], p["ids"]) for p in row])).tobytes() for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(parts)], names=["row", "ids"])

    is_long = F.coalesce(F.length(column(text)) > piece_chars, F.lit(False))
    short = map_text(texts.where(~is_long), text, f"`{ids}` array<int>", encoder)
    kept = without(texts.drop(column(text)), [ids])
    cut = pieces(texts.where(is_long).select(*(column(c) for c in [*kept, text])), text, piece_chars)
    cut = map_text(cut.withColumn("continues", (F.col("no") > 0) & F.col("piece").rlike("^[A-Za-z]")), "piece", "ids array<int>", encoder)
    whole = cut.groupBy("key").agg(F.first("row", ignorenulls=True).alias("row"), F.sort_array(F.collect_list(F.struct("no", "continues", "ids"))).alias("parts")).select("row", "parts")
    joined = whole.mapInArrow(joiner, f"row {whole.schema['row'].dataType.simpleString()}, ids array<int>")
    return short.unionByName(joined.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept)), F.col("ids").alias(ids)))


def decode(tokens: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds ``text``: what the ``tokenizers`` library decodes from ``ids`` for a vocabulary file without a decoder, special tokens included.

    That is the tokens joined by blanks. No ids give an empty text, and so does a null list.
    """
    content = broadcast_vocabulary(tokens.sparkSession, vocabulary)

    def decoder() -> Callable[[pa.Array], list]:
        tokenizer = Vocabulary(content.value).tokenizer
        if tokenizer.decoder is not None:
            raise ValueError("the vocabulary file has a decoder of its own")
        names = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])

        def compute(texts: pa.Array) -> list:
            if texts.null_count:
                texts = pa.array([x or [] for x in texts.to_pylist()], texts.type)
            begins = pc.subtract(texts.offsets, texts.offsets[0])
            return [pc.binary_join(pa.ListArray.from_arrays(begins, names.take(texts.flatten())), " ")]
        return compute

    return map_text(tokens, ids, f"`{text}` string", decoder, keep_text=True)
