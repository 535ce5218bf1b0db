"""Corpus operators on small made-up rows, against plain Python answers."""

from __future__ import annotations

import gzip
import hashlib
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivestat.llm import (
    fingerprints, fixity, line_runs, mixing, near_copies, packing, quality, repeated_spans, shards, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, n int"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: ordinary, null, empty, blank, repeated and long rows,
    with extra columns named like the operators' own."""
    base = words(60, 1)
    near = [*base[:30], "changed", *base[31:]]
    texts = [
        " ".join(base), " ".join(near), " ".join(base), None, "", " \n\t", "one two",
        "Shared line\nown text here", " shared LINE \nother text", "shared line",
        " ".join(words(20_000, 2)), " ".join(words(40, 3)) + "\n" + " ".join(words(40, 3)),
    ]
    rows = [(i, t, ("en", None, "xx")[i % 3], (None, "a", "b")[i % 3], "x", 1) for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id at all", None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_common_lines_go_everywhere(documents, empty):
    rows = line_runs.drop_common_lines(documents, min_documents=3).select("document.doc_id", "kept.*").collect()
    assert len(rows) == documents.count()
    kept = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows if r.doc_id is not None}
    assert kept[7] == ("own text here", 2, 1)
    assert kept[8] == ("other text", 2, 1)
    assert kept[9] == ("", 1, 1)
    assert kept[3] == ("", 1, 0)
    assert line_runs.drop_common_lines(empty, 3).count() == 0


def test_shard_cuts_are_minimax():
    draw = random.Random(5)
    for _ in range(100):
        sizes = np.array([draw.randint(0, 9) for _ in range(draw.randint(0, 9))], dtype=np.int64)
        count = draw.randint(1, 4)
        cuts = [0, *shards.minimax_cuts(sizes, count), len(sizes)]

        def best(at: int, left: int) -> int:
            if left == 1:
                return int(sizes[at:].sum())
            return min(max(int(sizes[at:end].sum()), best(end, left - 1)) for end in range(at, len(sizes) + 1))

        assert max(int(sizes[a:b].sum()) for a, b in zip(cuts, cuts[1:])) == best(0, count)


def test_shards_number_rows_without_gaps(documents, empty):
    rows = shards.shard_documents(documents, shards=3).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert len(rows) == documents.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert shards.shard_documents(empty).count() == 0


def test_fixity_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "page " * (i % 50)) for i in range(300)] + [(None, None, None)], "page_id long, url string, html string")
    records = fixity.warc_records(pages, pages_per_file=100).cache()
    assert fixity.audit_copies(records, records).count() == 0
    hurt = records.where("offset % 7 != 1").withColumn("record", F.when(F.col("offset") % 11 == 3, F.lit(b"?")).otherwise(F.col("record")))
    want = {
        (r.archive, r.offset, "missing" if r.offset % 7 == 1 else "changed")
        for r in records.collect() if r.offset % 7 == 1 or r.offset % 11 == 3
    }
    assert {(r.archive, r.offset, r.damage) for r in fixity.audit_copies(records, hurt).collect()} == want
    assert {r.damage for r in fixity.audit_copies(records.limit(0), records).collect()} == {"added"}


def test_warc_files_split_into_their_records(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "é\r\n\r\n" * i) for i in range(20)], "page_id long, url string, html string")
    rows = fixity.warc_records(pages).orderBy("offset").collect()
    (tmp_path / rows[0].archive).write_bytes(b"".join(r.record for r in rows))
    back = fixity.read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert back == rows


def test_damage_to_a_header_costs_one_record(spark, tmp_path):
    """Lengths and a compressed record are damaged on purpose; pages may hold record starts."""
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"page {i} \r\n\r\nWARC/1.1 " * 9) for i in range(20)], "page_id long, url string, html string")
    whole = [bytes(r.record) for r in fixity.warc_records(pages).orderBy("offset").collect()]
    hurt = list(whole)
    hurt[3] = hurt[3].replace(b"Content-Length: ", b"Content-Length: x")
    hurt[8] = hurt[8].replace(b"Content-Length: 1", b"Content-Length: 9")
    (tmp_path / "a.warc").write_bytes(b"".join(hurt))
    packed = [gzip.compress(r) for r in whole]
    packed[5] = packed[5][:30] + b"\xff\xff\xff\xff" + packed[5][34:]
    (tmp_path / "b.warc.gz").write_bytes(b"".join(packed))
    back = defaultdict(set)
    for row in fixity.read_warc(spark, str(tmp_path)).collect():
        back[row.archive].add(bytes(row.record))
    assert set(whole) - back["a.warc"] == {whole[3], whole[8]}
    assert set(whole) - back["b.warc.gz"] == {whole[5]}


def test_near_copies_match_brute_force(spark, empty, documents):
    draw = random.Random(3)
    texts = []
    for group in range(8):
        base = words(80, 100 + group)
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(80)] = "edit" + str(draw.randrange(1000))
            texts.append(" ".join(copy))
    rows = near_copies.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), limit=4).collect()
    sets = [set(near_copies.run_hashes(t).tolist()) for t in texts]
    links = Counter()
    for i, one in enumerate(sets):
        others = {frozenset(s) for s in sets if s != one and len(s & one) >= 0.8 * len(s | one)}
        links[i] = len(others)
    assert {r.doc_id: r.n_links for r in rows} == dict(links)
    odd = {r.doc_id: r for r in near_copies.find_near_copies(documents).collect()}
    assert odd[0].class_id == odd[1].class_id == odd[2].class_id == 0
    assert odd[0].n_copies == 3 and odd[4].class_id == odd[5].class_id == 3 and odd[10].n_links == 0
    assert near_copies.find_near_copies(empty).count() == 0


def test_near_copies_meet_in_split_buckets(spark):
    """All pairs have similarity 0.803, and all first buckets are above the limit."""
    shared = words(200, 50)
    texts = [" ".join(shared + words(24, 1000 + i)) for i in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    links = [r.n_links for r in near_copies.find_near_copies(table, limit=64).collect()]
    assert max(links) <= 299 and sum(links) >= 0.999 * 300 * 299


def test_pieces_fill_sequences(documents, empty):
    import os

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(documents, tokenizer, size=256).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert {r.doc_tokens for r in rows if r.doc_id in (3, 4, 5)} == {1}
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_word_tokenizer_equals_the_whole_one():
    import os

    from drivestat.llm.tokens import WordTokenizer

    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["", "it's 'S DON'T!!'s ''s", "½ ² ª x_y\x85c", "İstanbul ΟΔΟΣ", "<|endoftext|> hi", "é é", "日本 a\x1cb\x00c", "don’t “x” …"]
    want = [tokenizer._tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(b, "<u4").tolist() for b in tokenizer.encode(texts)] == want


def test_repeated_spans_stay_once(spark, documents, empty):
    passage = "Copied " + " ".join(words(30, 7)) + ". Then " + " ".join(words(30, 8)) + "."
    texts = ["Start here. " + passage + " End.", "other words " + passage + " And more.", "Nothing shared at all."]
    rows = repeated_spans.remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    kept = {r.document.doc_id: r.kept.text for r in rows}
    assert kept == {0: texts[0], 1: "other words And more.", 2: texts[2]}
    assert repeated_spans.remove_repeated_spans(documents).count() == documents.count()
    assert repeated_spans.remove_repeated_spans(empty).count() == 0


def test_passages_are_maximal_segments():
    def by_definition(weights, first, end):
        best = max(((sum(weights[i:j]), -i, -j) for i in range(first, end) for j in range(i + 1, end + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        i, j = -best[1], -best[2]
        return [*by_definition(weights, first, i), (i, j), *by_definition(weights, j, end)]

    draw = random.Random(9)
    for _ in range(300):  # irrational-like weights leave no ties
        weights = np.array([draw.uniform(-3, 2) for _ in range(draw.randint(0, 12))])
        assert [(a, b) for a, b, _ in toxicity.passages(weights)] == by_definition(weights.tolist(), 0, len(weights))


def test_passages_of_a_million_words():
    """Many small segments that no later one can join."""
    weights = np.tile([1.0, -1.5], 500_000)
    started = time.process_time()
    assert len(toxicity.passages(weights)) == 500_000
    assert time.process_time() - started < 20


def test_toxicity_learns_made_up_insults(spark, empty, documents):
    texts = [" ".join(words(30, i)) + (" grumblefoot" * 2 if i % 4 == 0 else "") for i in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = table.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(table, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(120, 200))
    assert toxicity.score_toxicity(documents, model).count() == documents.count()
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).count() == 0


def test_mix_comes_near_its_targets(spark, documents, empty):
    rows = [(i, " ".join(words(1 + i % 90, i)), "abcd"[min(i % 10, 3)]) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.repetitions(table, mixing.cyclic_weights(), block_rows=500)
    by_source = taken.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(by_source) == 4 and all(abs(r.taken - r.target) < 0.02 * r.target and r.most <= 3 for r in by_source)
    assert mixing.mixed(documents, mixing.cyclic_weights()).columns == documents.columns
    assert mixing.mixed(empty, mixing.cyclic_weights()).count() == 0


def test_quality_counts(documents, empty):
    rows = {r.document.doc_id: r for r in quality.judge_documents(documents).collect()}
    assert (rows[11].n_words, rows[11].n_repeat_words, rows[11].n_dup_lines, rows[11].base_failed) == (80, 80, 1, True)
    assert (rows[3].n_words, rows[3].kept) == (0, False)
    assert rows[10].n_words == 20_000 and not rows[10].base_failed
    assert quality.judge_documents(empty).count() == 0


def test_quality_rejects_words_between_separators(spark):
    """Made-up prose with common words, and pages of single words between bars."""
    draw = random.Random(9)

    def prose(i):
        return " ".join(draw.choice(quality.COMMON_WORDS["en"]) if draw.random() < 0.15 else w for w in words(150 + i % 90, i)) + "."

    texts = [prose(i) for i in range(200)] + [" | ".join(w * 3 for w in words(120, 500 + i)) for i in range(10)]
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = quality.judge_documents(table).select("document.doc_id", "kept", "char_distance", "word_distance").collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(200))


def test_quality_without_a_known_language(spark):
    """Made-up prose, mostly English; pages of symbols go in every language and in none."""
    langs = ["en"] * 8 + [None, "xx"]
    texts = [" ".join(words(150 + i % 90, i)) + "." for i in range(200)]
    texts += [" ".join("#$%" * 2 if j % 2 else w for j, w in enumerate(words(150, 500 + i))) for i in range(10)]
    rows = [(i, t, langs[i % 10]) for i, t in enumerate(texts)] + [(300, texts[0], "fr"), (301, texts[205], "fr")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = {r.document.doc_id: r for r in quality.judge_documents(table).collect()}
    assert {i for i, r in judged.items() if r.kept and i < 300} == set(range(200))
    assert judged[300].kept and judged[8].word_distance is None and judged[8].char_distance is not None


def test_fingerprints_estimate_likeness(documents, empty):
    rows = {r.document.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(documents).collect()}
    assert rows[0] == rows[2] and rows[3] == rows[4] == rows[5] and len(rows[0]) == fingerprints.BINS
    near = documents.sparkSession.createDataFrame([(rows[0], rows[1], rows[10])], "a string, b string, c string")
    alike, apart = near.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert abs(alike - 51 / 61) < 0.12 and apart < 0.12
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_unrelated_short_texts_are_not_alike(spark):
    texts = [(i, " ".join(words(3, 1000 + i))) for i in range(60)]
    prints = fingerprints.fingerprint_documents(spark.createDataFrame(texts, "doc_id long, text string"))
    prints = prints.select("document.doc_id", "fingerprint").checkpoint()
    other = prints.select(F.col("doc_id").alias("other_id"), F.col("fingerprint").alias("other"))
    pairs = prints.join(other, F.col("doc_id") < F.col("other_id"))
    assert pairs.agg(F.max(fingerprints.likeness(F.col("fingerprint"), F.col("other")))).first()[0] < 0.2
