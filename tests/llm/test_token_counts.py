import os
import random

from tokenizers import Tokenizer

from inflow.llm import token_counts
from tests.llm.conftest import ODD, invented

PIECES = [" ", " ", "  ", "\n", "\t", "a", "bc", "the", "ing", "'s", "'", "'r", "e", "'l", "l", "1", ".", "!!", "é", "　", "\x85", "\x1c", "<|endoftext|>", "漢字", "aaaa"]


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


def mixed_texts(n, most=16):
    rnd = random.Random(12)
    return ["".join(rnd.choices(PIECES, k=rnd.randint(0, most))) for _ in range(n)]


def plain_counts(rows):
    plain = Tokenizer.from_file(path())
    return sorted(((i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in rows), key=repr)


def test_counts_equal_the_tokenizer(make_docs):
    rows = [*ODD, *enumerate(mixed_texts(5000)), (6000, "x" * 4000), (6001, " " * 4000), (6002, invented(3000, 2).replace(" ", "\n \n"))]
    got = token_counts.count_tokens(make_docs(rows), path())
    assert sorted(map(tuple, got.collect()), key=repr) == plain_counts(rows)


def test_pieces_of_long_texts_compose_to_the_whole(make_docs, monkeypatch):
    monkeypatch.setattr(token_counts, "LONG_CHARS", 10)
    monkeypatch.setattr(token_counts, "PIECE_CHARS", 7)
    rows = [*enumerate(mixed_texts(400, 40)), (0, "a repeated id, and a text that is cut"), (None, "no id, and a text that is cut"), (501, "  " * 30), (502, "x" * 50), (503, "one <|endoftext|> two <|endoftext|>")]
    got = token_counts.count_tokens(make_docs(rows), path())
    assert sorted(map(tuple, got.collect()), key=repr) == plain_counts(rows)


def test_dropping_states_and_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(token_counts, "STATES", 5)
    monkeypatch.setattr(token_counts, "WORDS", 3)
    counter, plain = token_counts.Transducer(path()), Tokenizer.from_file(path())
    for text in [*mixed_texts(200), invented(300, 4)]:
        assert counter.count(text) == len(plain.encode(text, add_special_tokens=False).ids)


def test_no_documents_give_no_counts(make_docs):
    assert token_counts.count_tokens(make_docs([]), path()).collect() == []
