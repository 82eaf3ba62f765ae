"""Token counts from a deterministic transducer compiled out of a byte-pair vocabulary.

The transducer reads a word byte by byte and every transition carries the change in the number of
tokens. Its state holds, for each place at which a token of the vocabulary might still be
open, the letters read since, the token that ended there and how many tokens fewer the text had:
all that later letters can depend on. The last token of a prefix is the one open token that forms,
with the token before it, a pair the encoder itself would make; there is always exactly one.
States and transitions are compiled when a text first needs them.

Long texts are cut into chunks that separate tasks read. Where a cut went through a word, a chunk is
read as if a word began there; its map (tokens counted, letters up to the first split, state at the end)
is composed with the state that the chunk before it really ended in: both readings run on
until they meet in one state, from where their counts change alike.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column, map_text, pieces, without
from .vocabulary import Vocabulary, broadcast_vocabulary

CHUNK_CHARS = 16_384
#: Compiled states and remembered words of a task; beyond these it compiles anew.
STATES, REMEMBERED_WORDS = 250_000, 400_000
_BEGIN = (("", "", 0),)


class Transducer(dict):
    """From a word to its number of tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.model = vocabulary, vocabulary.model
        self.tokens = set(vocabulary.tokenizer.get_vocab(with_added_tokens=False))
        self.open = {t[:n] for t in self.tokens for n in range(len(t))}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.forget_words()
        self.forget_states()

    def forget_words(self) -> None:
        self.clear()
        self.update(dict.fromkeys(self.vocabulary.special, 1))

    def forget_states(self) -> None:
        self.pairs.clear()
        self.states, self.numbers, self.arcs = [_BEGIN], {_BEGIN: 0}, [{}]

    def __missing__(self, word: str) -> int:
        self[word] = found = self.run(0, self.vocabulary.model_text(word))[1]
        return found

    def run(self, state: int, letters: str) -> tuple[int, int]:
        """The state after these letters, and the tokens added."""
        arcs, total = self.arcs, 0
        for letter in letters:
            arc = arcs[state].get(letter) or self.compile(state, letter)
            state = arc[0]
            total += arc[1]
        return state, total

    def pair(self, left: str, right: str) -> bool:
        """Whether the encoder makes just these two tokens of their joint text."""
        if not left:
            return True
        found = self.pairs.get((left, right))
        if found is None:
            made = self.model.tokenize(left + right)
            self.pairs[left, right] = found = len(made) == 2 and made[0].value == left
        return found

    def compile(self, state: int, letter: str) -> tuple[int, int]:
        now = [(since + letter, before, fewer) for since, before, fewer in self.states[state]]
        last, change = next((since, fewer + 1) for since, before, fewer in now if since in self.tokens and self.pair(before, since))
        to = (*((since, before, fewer - change) for since, before, fewer in now if since in self.open), ("", last, 0))
        self.arcs[state][letter] = arc = self.number(to), change
        return arc

    def number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.arcs.append({})
        return self.numbers[state]

    def tidy(self) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.forget_words()
        if len(self.states) > STATES:
            self.forget_states()

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.vocabulary.words(text))) if text else 0

    def chunk(self, text: str, continues: bool) -> tuple[int, str, bool, str]:
        """A chunk's map: tokens if a word began with it, letters of a word it continues, whether that is all of it, state at its end."""
        words = self.vocabulary.words(text)
        end = self.run(0, self.vocabulary.model_text(words[-1]))[0]
        return sum(map(self.__getitem__, words)), self.vocabulary.model_text(words[0]) if continues else "", continues and len(words) == 1, json.dumps(self.states[end])

    def compose(self, chunks: list[dict]) -> int:
        """The tokens of a text from the maps of its chunks, in order."""
        total, at = 0, 0
        for chunk in chunks:
            total += chunk["tokens"]
            met = True
            if chunk["head"]:
                real, guess, met = at, 0, False
                for letter in chunk["head"]:
                    real, more = self.run(real, letter)
                    guess, counted = self.run(guess, letter)
                    total += more - counted
                    if real == guess:
                        met = True
                        break
            at = real if chunk["all_head"] and not met else self.number(tuple(map(tuple, json.loads(chunk["state"]))))
        return total


@lru_cache(1)
def transducer_of(content: str) -> Transducer:
    """The transducer of a vocabulary; a Python worker keeps what is compiled from task to task."""
    return Transducer(Vocabulary(content))


def count_tokens(texts: DataFrame, vocabulary: str, text: str = "text", into: str = "n_tokens", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Replaces the text column by its number of bytes, ``n_bytes``, and of tokens, ``into``.

    Tokens are those that the ``tokenizers`` library gives for the whole text with the byte-level vocabulary file at the path
    ``vocabulary``; a special token's string within a text counts as that token, and none are added. A null or empty
    text has none. Repeated rows stay; other columns are kept, but for those named as the new ones.
    """
    content = broadcast_vocabulary(texts.sparkSession, vocabulary)
    sized = texts.drop("n_bytes").withColumn("n_bytes", F.coalesce(F.octet_length(column(text)), F.lit(0)).cast("long"))
    kept = without(sized, [text, into])

    def counter() -> Callable[[pa.Array], list]:
        transducer = transducer_of(content.value)

        def compute(array: pa.Array) -> list:
            transducer.tidy()
            return [pa.array([transducer.count(t) for t in array.to_pylist()], pa.int64())]
        return compute

    def mapper() -> Callable[[pa.Array], list]:
        transducer = transducer_of(content.value)

        def compute(array: pa.Array) -> list:
            transducer.tidy()
            found = [transducer.chunk(t[1:], t[0] == "+") for t in array.to_pylist()]
            return [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.bool_(), pa.string()))]
        return compute

    def composer(batches):
        transducer = transducer_of(content.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(transducer.compose, batch.column(1).to_pylist()), pa.int64())], names=["row", "tokens"])

    is_long = F.coalesce(F.length(column(text)) > chunk_chars, F.lit(False))
    short = map_text(sized.where(~is_long), text, f"`{into}` long", counter)
    cut = pieces(sized.where(is_long).select(*(column(c) for c in [*kept, text])), text, chunk_chars)
    marked = cut.withColumn("piece", F.concat(F.when((F.col("no") > 0) & F.col("piece").rlike("^[A-Za-z]"), "+").otherwise("-"), "piece"))
    maps = map_text(marked, "piece", "tokens long, head string, all_head boolean, state string", mapper)
    whole = maps.groupBy("key").agg(F.first("row", ignorenulls=True).alias("row"), F.sort_array(F.collect_list(F.struct("no", "tokens", "head", "all_head", "state"))).alias("chunks")).select("row", "chunks")
    composed = whole.mapInArrow(composer, f"row {whole.schema['row'].dataType.simpleString()}, tokens long")
    return short.unionByName(composed.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept)), F.col("tokens").alias(into)))
