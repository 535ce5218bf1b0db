"""Whole results of the corpus jobs against plain Python, over the small table with
nulls and repeated rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from drivestat.llm import fingerprints, near_copies, packing, queries, repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(odd) -> pd.DataFrame:
    found = pd.read_parquet(os.path.join(odd, "documents.parquet"))
    return found.assign(text=[t or "" for t in found["text"]])


def _assert_same_rows(got, want) -> None:
    got, want = Counter(map(tuple, got)), Counter(map(tuple, want))
    different = list((got - want).items())[:3], list((want - got).items())[:3]
    assert different == ([], [])


def test_common_lines(spark, odd, texts):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    cut = [[(line, line.strip(" \t\n\x0b\f\r").translate(lower)) for line in t.split("\n")] for t in texts["text"]]
    held = Counter(key for lines in cut for key in {key for _, key in lines})
    want = []
    for doc_id, lines in zip(texts["doc_id"], cut):
        kept = [line for line, key in lines if not key or held[key] < 10]
        want.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert any(row[2] for row in want)
    _assert_same_rows(queries.common_lines(spark, odd).collect(), want)


def test_source_targets(spark, odd, texts):
    sizes = defaultdict(int)
    for source, text in zip(texts["source"], texts["text"]):
        sizes[source] += len(WORD.findall(text))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, itertools.cycle((5, 2, 1))))
    capped: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / free for s in names}
        above = {s for s in names if s not in capped and target[s] > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    of_id = dict(zip(texts["doc_id"], texts["source"]))
    taken = defaultdict(int)
    for row in queries.source_mix(spark, odd).collect():
        source = of_id[row.doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(target[source])
        assert row.taken <= 3 * row["size"]
        taken[source] += row.taken
    largest = max(len(WORD.findall(t)) for t in texts["text"])
    assert all(abs(taken[s] - target[s]) <= largest + 0.01 * target[s] for s in names)


def test_quality_counts(spark, odd, texts):
    def counts(doc_id, text):
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return doc_id, len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed

    judged = queries.document_quality(spark, odd).collect()
    _assert_same_rows([row[:6] + (row.base_failed,) for row in judged], map(counts, texts["doc_id"], texts["text"]))
    assert not any(row.base_failed and row.kept for row in judged)


def test_no_run_of_whole_sentences_is_left_in_two_documents(spark, odd, texts):
    def shared(rows) -> int:
        """Runs of 25 words or more, made of whole sentences, that two documents hold."""
        held = defaultdict(set)
        for doc_id, text in rows:
            sentences = [s.lower().split() for s in repeated_spans.sentence_runs(text, 25)[0]]
            for at in range(len(sentences)):
                run: list[str] = []
                for sentence in sentences[at:]:
                    run += sentence
                    if len(run) >= 25:
                        held[" ".join(run)].add(doc_id)
                        break
        return sum(len(holders) > 1 for holders in held.values())

    documents = queries.read_documents(spark, odd, "doc_id", "text")
    kept = repeated_spans.remove_repeated_spans(documents).select("document.doc_id", "kept.text").collect()
    assert len(kept) == len(texts)
    assert shared(zip(texts["doc_id"], texts["text"])) > 0
    assert shared(kept) == 0


def test_every_token_is_packed_once(spark, odd, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_sequences(spark, odd).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in zip(texts["doc_id"], texts["text"]):
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], dtype="<u4"), 0
        for row in sorted(pieces.pop(doc_id), key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    assert not pieces
    for places in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048


def test_placement_leaves_the_smallest_sum_of_squares():
    draw, size = random.Random(4), 12
    for _ in range(50):
        lengths = [draw.randint(1, size) for _ in range(40)]
        fills: dict[int, int] = {}
        for length, at, offset in zip(lengths, *packing.place_by_squares(lengths, size)):
            def squares(level: int) -> int:
                levels = Counter(f for f in fills.values() if f < size)
                levels[level] -= bool(level)
                levels[level + length] += level + length < size
                return sum(n * n for n in levels.values())

            assert fills.get(at, 0) == offset
            open_levels = {0, *(f for f in fills.values() if f + length <= size)}
            assert squares(offset) == min(map(squares, open_levels))
            fills[at] = offset + length


def test_near_copy_classes(spark, odd, texts):
    sets = [frozenset(near_copies.run_hashes(t).tolist()) for t in texts["text"]]
    holders = defaultdict(list)
    for doc_id, runs in zip(texts["doc_id"], sets):
        holders[runs].append(doc_id)
    where = defaultdict(list)
    for runs in holders:
        for run in runs:
            where[run].append(runs)
    root, links = {runs: runs for runs in holders}, Counter()

    def top(runs):
        while root[runs] is not runs:
            runs = root[runs]
        return runs

    for one in holders:
        common = Counter(other for run in one for other in where[run] if other is not one)
        for other, n in common.items():
            if n >= 0.8 * (len(one) + len(other) - n):
                links[one] += 1
                root[top(one)] = top(other)
    lowest = {}
    for runs, ids in holders.items():
        lowest[top(runs)] = min([*ids, *([lowest[top(runs)]] if top(runs) in lowest else [])])
    want = [(i, lowest[top(runs)], links[runs], len(ids)) for runs, ids in holders.items() for i in ids]
    found = near_copies.find_near_copies(queries.read_documents(spark, odd, "doc_id", "text"))
    _assert_same_rows(found.select("doc_id", "class_id", "n_links", "n_copies").collect(), want)


def test_fingerprints_estimate_the_share_of_common_runs(spark):
    """Made-up texts that share their first words in every degree."""
    draw = random.Random(8)

    def words(n):
        return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]

    base = words(300)
    texts = [" ".join(base)] + [" ".join(base[:n] + words(300 - n)) for n in range(20, 300, 20)]
    runs = [{tuple(t.split()[i : i + 5]) for i in range(296)} for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = fingerprints.fingerprint_documents(table).select("document.doc_id", "fingerprint").checkpoint()
    first = prints.filter("doc_id = 0").select(F.col("fingerprint").alias("first"))
    rows = prints.join(F.broadcast(first)).select("doc_id", fingerprints.likeness(F.col("fingerprint"), F.col("first")).alias("likeness"))
    errors = [abs(r.likeness - len(runs[0] & runs[r.doc_id]) / len(runs[0] | runs[r.doc_id])) for r in rows.collect()]
    assert max(errors) < 0.13 and sum(errors) / len(errors) < 0.04


def test_pipeline_stages_on_odd_and_empty_tables(spark, odd):
    documents = queries.read_documents(spark, odd, "*").limit(200)
    nulls = documents.limit(2).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in documents.schema])
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, documents.union(documents.limit(20)).union(nulls), odd)
        assert rows.count() > 0, name
        assert stage(spark, documents.limit(0), odd).count() == 0, name
        if name != "packing":
            assert rows.columns == documents.columns, name


def test_pipeline_packs_what_its_stages_keep(spark, odd):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, odd).select("doc_id").distinct().collect()}
    good = {r.doc_id for r in queries.document_quality(spark, odd).collect() if r.kept}
    assert packed and packed <= good
