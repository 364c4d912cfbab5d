"""Alignment of two tokenizers against a plain version, token by token."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tenure.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, pair string, chunk int"


def plain_bytes(token: str) -> bytes:
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = dict(zip([b for b in range(256) if b not in printable], range(256, 512))) | {b: b for b in printable}
    back = {chr(c): b for b, c in table.items()}
    return bytes(back[c] for c in token)


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([0, *map(len, tokens)]).tolist()
    return list(zip(ends[:-1], ends[1:]))


def plain(texts: list[str | None]) -> list[tuple]:
    """The same figures from every pair of byte ranges."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    linked, out = [], []
    for text in texts:
        a = first.encode(f" {text or ''}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [plain_bytes(first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {f" {text}".encode()}:
            linked.append([])
            out.append((0, 0, 0, 0, ""))
            continue
        in_a, in_b = spans(bytes_a), spans(bytes_b)
        links = [(a[i], b[j]) for i, x in enumerate(in_a) for j, y in enumerate(in_b) if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({e for _, e in in_a} & {e for _, e in in_b})
        groups = [
            "|".join(",".join(str(t) for t, (_, e) in zip(ids, where) if low < e <= high) for ids, where in ((a, in_a), (b, in_b)))
            for low, high in zip([0, *cuts], cuts)
        ]
        linked.append(links)
        out.append((len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    held = Counter(pair for links in linked for pair in set(links))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [(*x, sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links)) for x, links in zip(out, linked)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    signs = "abcdefgh  \n\t.,!0123456789ÄÖéñ日本語👍 "
    made = ["".join(rng.choices(signs, k=rng.randrange(1, 120))) for _ in range(60)]
    words = ["unbelievable", "tokenization", "Straße", "niño", "the", "of"]
    made += [" ".join(rng.choices(words, k=30)) for _ in range(20)]
    return [*made, None, "", " ", "<|endoftext|> <s> <0x41>", "▁", "a▁b", "\0", "  two  ", "x" * 3000, made[0], made[0]]


def test_figures_match_the_plain_version(spark, texts, monkeypatch):
    monkeypatch.setattr(alignment, "BATCH_BYTES", 700)
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 2000)
    rows = [(i if i % 10 else None, t, "x", 1) for i, t in enumerate(texts)]
    models = [open(os.path.join(FOLDER, n), "rb").read() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment.align(spark.createDataFrame(rows, SCHEMA), *models)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert found.columns == columns
    assert Counter(map(tuple, found.collect())) == Counter((r[0], *x) for r, x in zip(rows, plain(texts)))
    assert alignment.align(spark.createDataFrame([], SCHEMA), *models).count() == 0


def test_galloping_search_finds_the_first_place():
    rng = np.random.default_rng(2)
    for size, other in ((1, 1), (5, 300), (300, 301), (1000, 5000)):
        long = np.cumsum(rng.integers(1, 9, other))
        short = np.unique(rng.integers(0, long[-1] + 1, size))
        assert (alignment.gallop(short, long) == np.searchsorted(long, short)).all()
