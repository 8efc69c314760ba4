import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from inflow.llm import byte_bpe, packing
from tests.llm.conftest import ODD, invented

PIECES = [" ", " ", "\n", "\t", "a", "bc", "'s", "1", ".", "é", "　", "\x85", "\x1c", "<|endoftext|>", "漢字"]


def mixed_texts(n):
    rnd = random.Random(5)
    return ["".join(rnd.choices(PIECES, k=rnd.randint(0, 14))) for _ in range(n)]


def folder():
    return os.environ["TOKENIZER_DIR"]


def test_encoding_equals_one_call_per_text_and_decodes_back(make_docs):
    path = os.path.join(folder(), byte_bpe.RANKS_FILE)
    bpe = byte_bpe.encoding(path)
    rows = ODD + list(enumerate(mixed_texts(300))) + [(800, "x" * 3000 + "  \n" + invented(30_000, 3))]
    expected = []
    for i, text in rows:
        ids = bpe.encode_ordinary(text or "")
        expected.append((i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    got = byte_bpe.token_digests(make_docs(rows), path).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    back = byte_bpe.decode_ids(byte_bpe.encode_texts(make_docs(rows[:40]), path), path).collect()
    assert sorted(bytes(r.bytes) for r in back) == sorted((t or "").encode() for _, t in rows[:40])


def best_fit(lengths):
    """Sequences that plain best-fit needs when the longest pieces come first."""
    gaps = []
    for length in lengths:
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 1024) - length)
    return len(gaps)


def test_packed_pieces_cover_every_document_once(make_docs):
    rows = ODD + list(enumerate([*mixed_texts(200), *(invented(n, n) for n in range(100, 400, 5))]))
    plain = Tokenizer.from_file(os.path.join(folder(), "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    whole = [(i, [*plain.encode(t or "", add_special_tokens=False).ids, packing.END_ID]) for i, t in rows]
    got = packing.pack_documents(make_docs(rows), folder()).collect()
    expected = Counter()
    for i, ids in whole:
        cuts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        expected.update((i, p, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for p, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_no_lengths_need_more_sequences_than_plain_best_fit():
    rnd = random.Random(9)
    real = [len(text.split()) for text in (invented(n, n) for n in range(1, 400, 5))]
    for low, high, n in [(200, 600, 1000), (1, 60, 900), (500, 1024, 500), (1, 1024, 1500), (300, 350, 400), (341, 343, 100)]:
        lengths = [rnd.randint(low, high) for _ in range(n)] + real
        plain = packing.best_fit_patterns(Counter(lengths))
        assert sum(times for _, times in plain) == best_fit(sorted(lengths, reverse=True))
        for patterns in (plain, packing.plan_patterns(Counter(lengths))):
            used = Counter()
            for inside, times in patterns:
                assert sum(inside) <= 1024
                for length in inside:
                    used[length] += times
            assert used == Counter(lengths)
        assert sum(times for _, times in patterns) <= best_fit(sorted(lengths, reverse=True))


def test_patterns_use_every_piece_and_fill_gaps_exactly():
    counts = {512: 10, 300: 7, 212: 7, 1000: 3, 24: 3, 1024: 2}
    patterns = packing.plan_patterns(counts)
    used = Counter()
    for lengths, times in patterns:
        assert sum(lengths) <= 1024
        for length in lengths:
            used[length] += times
    assert used == Counter(counts)
    assert sum(times for _, times in patterns) == -(-sum(k * n for k, n in counts.items()) // 1024)


def test_packing_an_empty_table(make_docs):
    assert packing.pack_documents(make_docs([]), folder()).collect() == []
