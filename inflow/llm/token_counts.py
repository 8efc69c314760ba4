"""Counts the tokens of texts with a finite-state transducer compiled from a byte-level BPE tokenizer.

Reading one character moves the transducer along an arc that carries a number
of tokens. After every character the arcs passed so far add up to the token
count of the text read so far; an arc is negative where a longer token
replaces several. The transducer is deterministic and holds, for every place
at which a token may still begin, the token that ends there. States and arcs
are compiled from the merge rules when a text first needs them.

Long texts are cut into pieces that different tasks scan. Whatever state a
piece is entered in, all states agree from the first place on where white
space follows something else. So a piece's map from entry states to exit
states and counts is kept as the characters before its first such place, the
tokens between the first and the last, and the characters after. These maps
compose associatively, in the order of the pieces.

NULL texts count as empty and have no tokens. An empty table gives no rows;
repeated rows are counted each. Special strings inside texts are single
tokens, as the tokenizer's library has it.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inflow.llm.frames import map_rows

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 1024
#: Characters above which a text is cut, and characters of a piece.
LONG_CHARS, PIECE_CHARS = 4_000_000, 1_000_000
#: States and maps of words kept before a worker starts afresh, and characters of the longest word kept.
STATES, WORDS, LONGEST = 400_000, 1_000_000, 40
#: Every tokenizer counts these as white space, and what Python's \S matches as none.
_RESET, _LAST_RESET = regex.compile(r"(?<=\S)(?=[ \t\r\n])"), regex.compile(r"(?r)(?<=\S)(?=[ \t\r\n])")

#: (letters since a place where a token may begin, the token that ends there, tokens up to there less tokens up to here)
Word = tuple[tuple[str, str | None, int], ...]
EMPTY: Word = (("", None, 0),)


class Merges:
    """The merge rules: which tokens exist, and which may stand next to each other."""

    def __init__(self, rules: list, letters: list[str]) -> None:
        pairs = [tuple(r.split(" ") if isinstance(r, str) else r) for r in rules]
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in reversed(pairs)}
        self.tokens, self.begins, self.fitting = set(letters), set(), {}
        self.edges: tuple[dict, dict] = {}, {}
        for a, b in pairs:
            # A token that its own bytes don't merge into never occurs.
            if a in self.tokens and b in self.tokens and self.fit(a, b, self.rank[a, b]):
                self.tokens.add(a + b)
        for token in self.tokens:
            self.begins.update(token[:i] for i in range(1, len(token)))

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that stand at one end while ``token`` is merged, each with the rank that uses it up."""
        if (known := self.edges[side].get(token)) is None:
            known, part = [(token, float("inf"))], token
            while part in self.parts:
                pair = self.parts[part]
                part = pair[side]
                known.append((part, self.rank[pair]))
            self.edges[side][token] = known
        return known

    def fit(self, left: str, right: str, before: float = float("inf")) -> bool:
        """No rule ranked under ``before`` merges across the border of the two tokens."""
        rank, rights = self.rank.get, self.edge(right, 0)
        for a, a_until in self.edge(left, 1):
            for b, b_until in rights:
                # Of equal ranks the pair further left merges first.
                if (merged := rank((a, b))) is not None and merged < before and merged < a_until and merged <= b_until:
                    return False
        return True

    def fits(self, left: str | None, right: str) -> bool:
        if left is None:
            return True
        if (known := self.fitting.get((left, right))) is None:
            known = self.fitting[left, right] = self.fit(left, right)
        return known


class State(dict):
    """One state: its arcs by character, each with the next state and the tokens it adds."""

    __slots__ = ("transducer", "key")

    def __missing__(self, char: str) -> tuple[State, int]:
        key, added = self.transducer.step(self.key, char)
        arc = self[char] = self.transducer.state(key), added
        return arc


class Crossing(Exception):
    """White space follows white space, so words can't be counted one by one."""


class Words(dict):
    """Tokens of every word met so far with the white space before it: its whole map, since all entry states agree there."""

    def __init__(self, tokens: Callable[[str], int]) -> None:
        self.tokens = tokens

    def __missing__(self, word: str) -> int:
        if not word or word[-1].isspace():
            raise Crossing
        added = self.tokens(word if word[0] == "\n" else " " + word)
        if len(word) <= LONGEST:
            if len(self) >= WORDS:
                self.clear()
            self[word] = added
        return added


class Transducer:
    """The compiled tokenizer.

    A state's key is (kind, word, back, tail): the kind of characters that go
    on (letters L, numbers N, others O, white space W, contractions as far as
    read), the word's state and, for white space, what leaving its last
    character to the next word adds, and that character.
    """

    START = ("", EMPTY, 0, "")

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        vocabulary = description["model"]["vocab"]
        self.merges = Merges(description["model"]["merges"], [t for t in vocabulary if len(t) == 1])
        special = [t["content"] for t in description["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, tuple[str, str]] = {}
        self.states: dict[tuple, State] = {}
        self.words = Words(self.scan)

    def state(self, key: tuple) -> State:
        found = self.states.get(key)
        if found is None:
            if len(self.states) >= STATES:
                # Arcs lead on to dropped states, which live until the current text has left them.
                for state in self.states.values():
                    state.clear()
                self.states.clear()
            found = self.states[key] = State()
            found.transducer, found.key = self, key
        return found

    def character(self, char: str) -> tuple[str, str]:
        """Its kind and its bytes as the vocabulary spells them, as the tokenizer itself sees them."""
        if (known := self.known.get(char)) is None:
            kind = next((kind for kind, other in (("L", "a"), ("N", "1"), ("O", "!")) if len(self.split(other + char)) == 1), "W")
            known = self.known[char] = kind, "".join(part for part, _ in self.split(char))
        return known

    def read(self, word: Word, letters: str) -> tuple[Word, int]:
        """The word after more letters, and the tokens they add."""
        total = 0
        for letter in letters:
            token, added = next((since + letter, n + 1) for since, last, n in word if since + letter in self.merges.tokens and self.merges.fits(last, since + letter))
            word = (*((since + letter, last, n - added) for since, last, n in word if since + letter in self.merges.begins), ("", token, 0))
            total += added
        return word, total

    def tokens(self, chars: str) -> int:
        """Tokens of a few characters that are one word."""
        return self.read(EMPTY, "".join(self.character(c)[1] for c in chars))[1]

    def step(self, key: tuple, char: str) -> tuple[tuple, int]:
        kind, word, back, tail = key
        new, letters = self.character(char)
        if new == kind[:1] or (new == "L" and kind in ("'r", "'v", "'l")) or (new == "O" and kind == "'"):
            if kind[1:] and char == {"r": "e", "v": "e", "l": "l"}[kind[1:]]:
                return self.START, self.tokens(kind + char) - self.tokens("'") - self.tokens(kind[1:])
            word, added = self.read(word, letters)
            return (new, word, *((-added, char) if new == "W" else (0, ""))), added
        if kind == "'" and char in "stmd":
            return self.START, self.tokens("'" + char) - self.tokens("'")
        # A new word begins. White space leaves it its last character: a blank joins it, any other stands alone.
        word, added = EMPTY, 0
        if kind == "W":
            added = back
            if tail == " ":
                word, first = self.read(word, self.character(tail)[1])
                added += first
            else:
                added += self.tokens(tail)
        word, first = self.read(word, letters)
        if new == "W":
            return (new, word, -first, char), added + first
        if char == "'" and tail != " ":
            new = "'"
        elif kind == "'" and char in "rvl":
            new = "'" + char
        return (new, word, 0, ""), added + first

    def scan(self, text: str) -> int:
        """Tokens of a text without special strings, character by character."""
        state, total = self.state(self.START), 0
        for char in text:
            state, added = state[char]
            total += added
        return total

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if self.special is not None and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            if words and (not first or first[-1].isspace()):
                raise Crossing
            return self.scan(first) + sum(map(self.words.__getitem__, words))
        except Crossing:
            return self.scan(text)


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    return Transducer(path)


#: A piece's map: characters before the first place where all entry states agree, tokens from there to the last such
#: place, characters after it; without such a place the whole piece and None.
PieceMap = tuple[str, int | None, str]


def piece_map(piece: str, counter: Transducer) -> PieceMap:
    first = _RESET.search(piece)
    if first is None:
        return piece, None, ""
    last = _LAST_RESET.search(piece)
    return piece[: first.start()], counter.count(piece[first.start() : last.start()]), piece[last.start() :]


def composed(maps: Iterable[PieceMap], counter: Transducer) -> int:
    """Tokens of the text whose pieces have these maps."""

    def then(a: PieceMap, b: PieceMap) -> PieceMap:
        if b[1] is None:
            return (a[0] + b[0], None, "") if a[1] is None else (a[0], a[1], a[2] + b[0])
        return (a[0] + b[0], b[1], b[2]) if a[1] is None else (a[0], a[1] + counter.count(a[2] + b[0]) + b[1], b[2])

    head, middle, tail = reduce(then, maps, ("", None, ""))
    return counter.count(head) + (middle or 0) + counter.count(tail)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    short, long = texts.where(F.length("text") <= LONG_CHARS), texts.where(F.length("text") > LONG_CHARS)

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        counter = transducer(tokenizer_path)
        yield {"doc_id": batch.column(0), "n_bytes": batch.column(1), "n_tokens": [counter.count(t.as_py()) for t in batch.column(2)]}

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        for doc, n_bytes, text in zip(*batch.columns, strict=True):
            row, whole = next(numbers(TaskContext.get().taskAttemptId())), text.as_py()
            for piece, at in enumerate(range(0, len(whole), PIECE_CHARS)):
                yield {"task": [TaskContext.get().partitionId()], "row": [row], "piece": [piece], "doc_id": [doc.as_py()], "n_bytes": [n_bytes.as_py()], "text": [whole[at : at + PIECE_CHARS]]}

    def scan(batch: pa.RecordBatch) -> Iterator[dict]:
        maps = [piece_map(t.as_py(), transducer(tokenizer_path)) for t in batch.column(5)]
        yield {**{n: batch.column(n) for n in ("task", "row", "piece", "doc_id", "n_bytes")}, **{n: [m[i] for m in maps] for i, n in enumerate(("head", "middle", "tail"))}}

    def join(batch: pa.RecordBatch) -> Iterator[dict]:
        totals = [composed(((m["head"], m["middle"], m["tail"]) for m in maps.as_py()), transducer(tokenizer_path)) for maps in batch.column(2)]
        yield {"doc_id": batch.column(0), "n_bytes": batch.column(1), "n_tokens": totals}

    key, counts = "task int, row long, piece int, doc_id long, n_bytes long", "doc_id long, n_bytes long, n_tokens long"
    pieces = map_rows(long.select("doc_id", "n_bytes", "text"), cut, f"{key}, text string")
    maps = map_rows(pieces.repartition("task", "row", "piece"), scan, f"{key}, head string, middle long, tail string")
    # A text has at most 2 ** 31 bytes, so few pieces meet here, and only their maps.
    whole = maps.groupBy("task", "row", "doc_id", "n_bytes").agg(F.sort_array(F.collect_list(F.struct("piece", "head", "middle", "tail"))).alias("maps"))
    return map_rows(short.select("doc_id", "n_bytes", "text"), count, counts).unionByName(map_rows(whole.select("doc_id", "n_bytes", "maps"), join, counts))


@lru_cache(maxsize=1)
def numbers(attempt: int) -> Iterator[int]:
    """Numbers the rows that one task attempt cuts."""
    return itertools.count()


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a training sequence of 1024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
