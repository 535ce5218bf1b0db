"""Token links of two tokenizers against whole-text encoding in plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from drivestat.llm import token_links

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")

TEXTS = [
    "", None, "  ", " a", "a ", "a  b\n  c", "a marked▁space", "<|endoftext|> <s> </s> <0x41>", "\n\n a\n",
    "don't  stop\t 's", "  b　 c", "日本語 テキスト😀", "\x00 \x1c a\x1c b", "é" * 50, "w" * 50_000, "ab cab",
    "The same words in two texts", "The same words in two texts", "'ll 'll", "The words, the WORDS and the wordier ones",
]


def linked(rows: list[tuple[int, str | None]]) -> list[tuple]:
    """Every text encoded whole; all links counted in dictionaries."""
    a_of = Tokenizer.from_file(PATHS[0])
    a_of.encode_special_tokens = True
    b_of = SentencePieceProcessor(model_file=PATHS[1])
    values = token_links.byte_values()
    found, counts, best = [], Counter(), defaultdict(int)
    for doc_id, text in rows:
        a = a_of.encode(f" {text}", add_special_tokens=False) if text else None
        ids = a.ids if a else []
        tokens_a = [bytes(map(values.__getitem__, t)) for t in a.tokens] if a else []
        pieces = b_of.encode(text) if text else []
        tokens_b = [token_links.piece_bytes(b_of.id_to_piece(i)) for i in pieces]
        if text and {b"".join(tokens_a), b"".join(tokens_b)} != {f" {text}".encode()}:
            ids, tokens_a, pieces, tokens_b = [], [], [], []
        ends_a, ends_b, groups, end = defaultdict(list), defaultdict(list), [], 0
        for ends, numbers, tokens in ((ends_a, ids, tokens_a), (ends_b, pieces, tokens_b)):
            at = 0
            for number, token in zip(numbers, tokens):
                at += len(token)
                ends[at].append(number)
        held: tuple[list[int], list[int]] = ([], [])
        for end in sorted({*ends_a, *ends_b}):
            held[0].extend(ends_a.get(end, []))
            held[1].extend(ends_b.get(end, []))
            if end in ends_a and end in ends_b:
                groups.append(held)
                held = ([], [])
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        counts.update(links.keys())
        found.append((doc_id, len(ids), len(pieces), groups, links))
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [
        (
            doc_id, n_a, n_b, len(groups), links.total(),
            sum(n for pair, n in links.items() if counts[pair] == best[pair[0]]),
            sum(n * counts[pair] for pair, n in links.items()),
            hashlib.sha256(
                ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups).encode()
            ).hexdigest() if groups else "",
        )
        for doc_id, n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize("known_pairs", [200_000, 3])
def test_links_equal_plain_python(spark, known_pairs):
    rows = list(enumerate(TEXTS))
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, row int, pairs int").repartition(3)
    found = token_links.link_tokens(documents, *PATHS, known_pairs=known_pairs)
    assert sorted(map(tuple, found.collect())) == linked(rows)


def test_links_of_an_empty_table(spark):
    assert token_links.link_tokens(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0


def test_the_same_bytes_have_one_partner():
    aligner = token_links.WordAligner(*PATHS)
    same = aligner.same_bytes()
    for a in range(0, len(same), 97):
        if same[a] >= 0:
            assert aligner.bytes_a[a] == aligner.bytes_b[same[a]]
