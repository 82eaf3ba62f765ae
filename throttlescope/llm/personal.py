"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IPv4 addresses, card and phone numbers. What they miss in one place they often find in another:
the field labels all words of a text that hold a digit or an ``@``. Neighbours in the text share a chain potential; repeated or
similar words, however many and far apart, are tied to one shared node by a skip potential that favours equal labels. If patterns
found some of them, that node has their label. Loopy belief propagation passes messages along both kinds of links, for many texts at
once. Words that the patterns found keep their labels; others get one if its belief is high enough, also in texts without any match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column, map_text

KINDS = ("email", "ip", "card", "phone")
#: Patterns of the numbers, written so that a search never reads a character more than a few times; an IP address begins where its digits do.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")
_MARKED_WORD = re.compile("(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
_MARKS = ".,;:!?()[]{}<>\"'"
#: Texts that the potentials are learned from at most, those with the smallest hashes; kinds of word shapes told apart.
SAMPLE_ROWS, SHAPES = 20_000, 1024
#: Rounds of messages at most, and the change of a message under which it is settled. In a graph with loops messages may never settle; such texts are marked.
ROUNDS, SETTLED, SURE = 60, 1e-4, 0.9
#: The log potential of a label that a node cannot have, whatever its neighbours say.
NEVER = -1e9


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def accepted(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in found.split(".")))
    digits = "".join(_DIGIT.findall(found))
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each address, found from its ``@`` outwards: a domain must follow, and the name before it may begin right after the last address."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the patterns as (start, rank of the kind, end), in order; matches of one kind do not overlap."""
    out = [(start, 0, end) for start, end in emails(text)]
    if _DIGIT.search(text):
        for rank in (1, 2, 3):
            kind = KINDS[rank]
            out += [(m.start(), rank, m.end()) for m in PATTERNS[kind].finditer(text) if accepted(kind, m[0])]
    return sorted(out)


def shape(word: str) -> int:
    """A number for the kinds of characters in a word and roughly how many there are."""
    kinds = ["9" if c.isdigit() else "a" if c.isalpha() else c for c in word]
    value = len(word).bit_length()
    for i, c in enumerate(kinds):
        if i == 0 or c != kinds[i - 1]:
            value = (value * 131 + ord(c)) % 1_000_003
    return value % SHAPES


def likeness(word: str) -> str:
    """Equal for repeated and similar words: the digits of numbers, the letters and digits of others, in lower case."""
    digits = "".join(_DIGIT.findall(word))
    return digits[-9:] if len(digits) >= 7 else "".join(filter(str.isalnum, word.lower()))


def nodes(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """The words to label as (start, end, label, word): those with a digit or an @. Label 0 is none, else one more than the kind's rank."""
    out, i = [], 0
    for m in _MARKED_WORD.finditer(text):
        word = m[0]
        while i < len(spans) and spans[i][2] <= m.start():
            i += 1
        hit = next((s for s in spans[i:i + 4] if s[0] < m.end() and s[2] > m.start()), None)
        start = m.start() + len(word) - len(word.lstrip(_MARKS))
        out.append((start, max(start + 1, m.start() + len(word.rstrip(_MARKS))), hit[1] + 1 if hit else 0, word))
    return out


@dataclass
class SkipChain:
    """Log potentials: of shapes and labels, of neighbouring labels, and of a label unlike that of the node shared by similar words."""

    unary: np.ndarray
    chain: np.ndarray
    skip: float

    def beliefs(self, texts: list[list[tuple[int, int, int, str]]]) -> tuple[np.ndarray, np.ndarray]:
        """The label probabilities of all words of some texts after message passing, and for each text whether its messages settled."""
        owner = np.repeat(np.arange(len(texts)), [len(found) for found in texts])
        words = [word for found in texts for *_, word in found]
        n, k = len(words), len(KINDS) + 1
        own = self.unary[[shape(w) for w in words]].copy()
        fixed = np.array([label for found in texts for _, _, label, _ in found], int)
        known = np.flatnonzero(fixed)
        own[known] = NEVER
        own[known, fixed[known]] = 0
        alike: dict[tuple[int, str], list[int]] = {}
        for i, (text, word) in enumerate(zip(owner.tolist(), words)):
            alike.setdefault((text, likeness(word)), []).append(i)
        groups = [group for group in alike.values() if len(group) > 1]
        shared = np.zeros((len(groups), k))
        for row, group in zip(shared, groups):
            labels = [fixed[i] for i in group if fixed[i]]
            if labels:
                row[:] = NEVER
                row[labels] = 0
        own = np.concatenate([own, shared])
        left = np.flatnonzero(owner[1:] == owner[:-1])
        members = np.array([i for group in groups for i in group], int)  # one link for each word, so that edges grow with the words
        hubs = n + np.repeat(np.arange(len(groups)), [len(group) for group in groups])
        source = np.concatenate([left, left + 1, members, hubs])
        target = np.concatenate([left + 1, left, hubs, members])
        a, b = len(left), len(members)
        back = np.concatenate([np.arange(a, 2 * a), np.arange(a), np.arange(2 * a + b, 2 * a + 2 * b), np.arange(2 * a, 2 * a + b)])
        chain, skip = np.exp(self.chain), np.exp(self.skip * (np.eye(k) - 1))
        ties = ((slice(0, a), chain), (slice(a, 2 * a), chain.T), (slice(2 * a, None), skip))
        messages, change = np.zeros((len(source), k)), np.zeros(len(source))

        def totals() -> np.ndarray:
            total = own.copy()
            np.add.at(total, target, messages)
            return total

        for _ in range(ROUNDS):
            sent = totals()[source] - messages[back]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            new = np.concatenate([sent[part] @ tie for part, tie in ties])
            new = np.log(new / new.sum(axis=1, keepdims=True))
            change = np.abs(new - messages).max(axis=1)
            messages = 0.5 * messages + 0.5 * new
            if change.max(initial=0) < SETTLED:
                break
        settled = np.ones(len(texts), bool)
        inner = np.where(source < n, source, target)  # every link has a word at one end at least
        settled[owner[inner[change >= SETTLED]]] = False
        total = totals()[:n]
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True), settled

    def spans(self, texts: list[str | None]) -> Iterator[tuple[list[tuple[int, int, int]], list[tuple[int, int, int]], bool]]:
        """For each text the spans of the patterns, those that the field adds, and whether its messages settled."""
        base = [base_spans(text) if text else [] for text in texts]
        found = [nodes(text, known) if text else [] for text, known in zip(texts, base)]
        found = [[] if all(label for _, _, label, _ in words) else words for words in found]
        beliefs, settled = self.beliefs(found)
        at = 0
        for known, words, sure in zip(base, found, settled.tolist()):
            added: list[tuple[int, int, int]] = []
            for (start, end, label, _), belief in zip(words, beliefs[at:at + len(words)]):
                rank = int(belief.argmax()) - 1
                if label or rank < 0 or belief.max() < SURE:
                    continue
                if added and added[-1][1] == rank and start - added[-1][2] <= 2:  # parts of one number
                    start = added.pop()[0]
                added.append((start, rank, end))
            at += len(words)
            yield known, added, sure


def fit(texts: DataFrame, key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> SkipChain:
    """Learns the potentials from words that the patterns label, in a bounded sample of texts that hold a digit or an ``@``."""
    sample = texts.select(column(text).alias("text"), F.xxhash64(column(key)).alias("h")).where(F.col("text").rlike("[0-9@]"))
    chosen = sample.select("h").orderBy("h").limit(sample_rows).distinct()

    def count(batches):
        for batch in batches:
            shapes, chain, alike = np.zeros((SHAPES, 5), int), np.zeros((5, 5), int), np.zeros(2, int)
            for body in batch.column(0).to_pylist():
                last: dict[str, int] = {}
                before = None
                for *_, label, word in nodes(body, base_spans(body)):
                    shapes[shape(word), label] += 1
                    if before is not None:
                        chain[before, label] += 1
                    before, like = label, likeness(word)
                    if like in last:
                        alike[int(last[like] == label)] += 1
                    last[like] = label
            cells = np.concatenate([shapes.ravel(), chain.ravel(), alike])
            at = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(cells[at], pa.int64())], names=["cell", "n"])

    rows = sample.join(F.broadcast(chosen), "h").select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(SHAPES * 5 + 27)
    for row in rows:
        cells[row["cell"]] = row["n"]
    shapes, chain, alike = cells[: SHAPES * 5].reshape(SHAPES, 5) + 0.05, cells[SHAPES * 5:-2].reshape(5, 5) + 1, cells[-2:] + 1
    shapes[:, 0] += 1
    unary = np.log(shapes / shapes.sum(axis=1, keepdims=True))
    independent = np.outer(chain.sum(axis=1), chain.sum(axis=0)) / chain.sum()
    return SkipChain(unary, np.clip(np.log(chain / independent), -2, 2) * 0.5, float(np.clip(np.log(alike[1] / alike[0]), 0.5, 6)))


def find(texts: DataFrame, model: SkipChain, text: str = "text", into: str = "spans", settled: str = "settled", keep_text: bool = False) -> DataFrame:
    """Adds ``into``: every span as (start, rank, kind, end, base), in characters and in order; ``base`` marks those of the patterns.

    ``settled`` tells whether the field's messages came to rest within ``ROUNDS``. Null and empty texts have no spans. Columns of these names are replaced.
    """

    def finder():
        def compute(array: pa.Array) -> list:
            out, rest = [], []
            for base, added, sure in model.spans(array.to_pylist()):
                marked = sorted([(*span, True) for span in base] + [(*span, False) for span in added])
                out.append([{"start": s, "rank": r, "kind": KINDS[r], "end": e, "base": b} for s, r, e, b in marked])
                rest.append(sure)
            return [pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("base", pa.bool_())]))),
                    pa.array(rest, pa.bool_())]
        return compute

    return map_text(texts, text, f"`{into}` array<struct<start:int,rank:int,kind:string,end:int,base:boolean>>, `{settled}` boolean", finder, keep_text)


def mask(texts: DataFrame, model: SkipChain, text: str = "text") -> DataFrame:
    """The texts with every span replaced by its kind in angle brackets; overlapping spans are replaced together, under the first one's kind."""

    def masker():
        def compute(array: pa.Array) -> list:
            out, bodies = [], array.to_pylist()
            for body, (base, added, _) in zip(bodies, model.spans(bodies)):
                parts, at = [], 0
                for start, rank, end in sorted(base + added):
                    if start >= at:
                        parts += [body[at:start], f"<{KINDS[rank]}>"]
                    at = max(at, end)
                out.append(body if not parts else "".join(parts) + body[at:])
            return [pa.array(out, pa.string())]
        return compute

    order = texts.columns
    return map_text(texts, text, f"`{text}` string", masker).select(*(column(c) for c in order))
