"""Quality rules for documents, as column expressions only.

Two base rules reject very short texts and texts that repeat runs of words. The
method's own rule compares a document with its language: the shares of
character classes and of common words are held against the mean shares over all
documents of that language by the Jensen-Shannon distance. A document is too far
off if it lies many spreads above the median distance of its language. Documents
of no known language are held against all documents, by their characters. Short
texts vary more by chance, so medians and spreads are taken among texts of like
length, and each comparison has a minimum length below which it says nothing.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestat.llm.rows import packed, word_runs, words
from drivestat.session import checkpoint_dir

#: Frequent function words by language; their shares make the word histogram.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "are", "as", "with", "by", "this"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "sur"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "nicht", "ein"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para", "con", "no"),
}
#: Classes of characters other than lower-case letters and spaces.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "mark": r"[.,;:!?'\"()\-]", "symbol": r"[#*$%&|<>]"}
MIN_CHARS = 200
MIN_WORDS = 100
#: Accepted distance above the median, in spreads: from the lower quartile to the
#: median, where junk has no part. Addresses and keys in a good text change its
#: characters more than its words.
CHAR_SPREADS = 15
WORD_SPREADS = 4.5
#: Accepted above the median in any case, as many equal texts leave no spread.
MIN_MARGIN = 0.05
#: A mean or median needs so many documents; languages with fewer are judged like unknown ones.
MIN_DOCUMENTS = 30
#: Stands for all documents where a language has no reference.
ALL = ""
#: Lengths are classed by powers of two, from below 2^6 to 2^10 words and more.
SHORTEST, LONGEST = 5, 10
RUN_WORDS = 8


class Reference(NamedTuple):
    """Mean shares of a language or of all documents, and the largest accepted
    distances from them by class of length."""

    char_shares: list[float]
    word_shares: list[float]
    char_limits: list[float]
    word_limits: list[float]


def _histograms(documents: DataFrame) -> DataFrame:
    """Every input row as ``document`` with its words, character counts and the
    shares of character classes and of its language's common words."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    everyone = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    rows = packed(documents).select(
        "document",
        words(text).alias("words"),
        # What is left without lower-case letters and spaces is short, and holds the other classes.
        F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "").alias("rare"),
    )
    rows = rows.select(
        "*",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform(F.filter("words", lambda w: F.lower(w).isin(everyone)), F.lower).alias("common"),
    )
    count = {name: F.length("rare") - F.length(F.regexp_replace("rare", f"{chars}+", "")) for name, chars in CLASSES.items()}
    rows = rows.select("*", *[n.alias(name) for name, n in count.items()])
    counted = [F.col(name) for name in CLASSES]
    other = F.length("rare") - reduce(add, counted)
    lower = F.col("word_chars") - F.length("rare")
    words_of = F.create_map(*[x for lang, ws in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, ws)))])
    rows = rows.select(
        "*",
        F.array(lower, *counted, other).alias("chars"),
        F.transform(
            F.element_at(words_of, F.col("document.lang")),
            lambda w: F.size("common") - F.size(F.array_remove(F.col("common"), w)),
        ).alias("hits"),
    )
    rest = F.size("words") - F.aggregate("hits", F.lit(0), lambda a, b: a + b)
    return rows.select(
        "document", "words", "word_chars", F.col("symbol").cast("long").alias("n_symbols"),
        _shares(F.col("chars"), F.col("word_chars")).alias("char_shares"),
        _shares(F.concat("hits", F.array(rest)), F.size("words")).alias("word_shares"),
    )


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def _distance(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(one, other, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _length_class(n_words: Column) -> Column:
    power = F.floor(F.log2(F.greatest(n_words, F.lit(1))))
    return (F.least(F.greatest(power, F.lit(SHORTEST)), F.lit(LONGEST)) - SHORTEST).cast("int")


def _of_language(lang: Column, values: dict[str, list[float]]) -> Column:
    """The values of a language, or those of all documents if it has none of its own."""
    if not values:
        return F.lit(None).cast("array<double>")
    known = F.create_map(*[x for name, of in values.items() for x in (F.lit(name), F.array(*map(F.lit, of)))])
    return F.element_at(known, F.when(lang.isin(*values), lang).otherwise(ALL))


def language_references(documents: DataFrame) -> dict[str, Reference]:
    """Mean shares of character classes and common words over all documents of
    each language in COMMON_WORDS that are long enough, and the limits that
    follow from the distances of all its documents.

    ALL has the mean character shares of all documents, for languages with few
    documents and unknown ones. It has no common words of its own.
    """
    checkpoint_dir(documents.sparkSession)
    lang = F.when(F.col("document.lang").isin(*COMMON_WORDS), F.col("document.lang")).otherwise(ALL)
    rows = (
        _histograms(documents.select("text", "lang"))
        .where(F.col("word_chars") >= MIN_CHARS)
        .select(lang.alias("lang"), F.size("words").alias("n_words"), "char_shares", "word_shares")
        .checkpoint()
    )
    sizes = {"char_shares": len(CLASSES) + 2, "word_shares": 1 + max(map(len, COMMON_WORDS.values()))}
    means = [F.array(*[F.avg(F.get(name, F.lit(n))) for n in range(size)]).alias(name) for name, size in sizes.items()]
    long_rows = rows.where(F.col("n_words") >= MIN_WORDS)
    by_language = long_rows.where(F.col("lang") != ALL).groupBy("lang").agg(*means, F.count("*").alias("n")).collect()
    found = {r.lang: r for r in by_language if r.n >= MIN_DOCUMENTS}
    overall = rows.agg(*means).first()
    if overall.char_shares[0] is None:
        return {}
    char_shares = {name: r.char_shares for name, r in found.items()} | {ALL: overall.char_shares}
    word_shares = {name: r.word_shares for name, r in found.items()} | {ALL: [0.0]}

    # Every document counts for its language, if that has a reference, and for ALL.
    known = F.col("lang").isin(*found)
    word = F.when(
        known & (F.col("n_words") >= MIN_WORDS), _distance(F.col("word_shares"), _of_language(F.col("lang"), word_shares))
    )
    measured = rows.select(
        "lang", _length_class(F.col("n_words")).alias("length"), word.alias("word"),
        _distance(F.col("char_shares"), _of_language(F.col("lang"), char_shares)).alias("own"),
        _distance(F.col("char_shares"), _of_language(F.lit(ALL), char_shares)).alias("general"),
    )
    both = F.array(F.struct("lang", F.col("own").alias("char")), F.struct(F.lit(ALL).alias("lang"), F.col("general").alias("char")))
    distances = measured.select("length", "word", F.inline(F.when(known, both).otherwise(F.slice(both, 2, 1))))
    quartiles = [F.percentile_approx(name, [0.25, 0.5]).alias(name) for name in ("char", "word")]
    counts = [F.count(name).alias(f"n_{name}") for name in ("char", "word")]
    groups = {(r.lang, r.length): r for r in distances.rollup("lang", "length").agg(*quartiles, *counts).collect()}

    def limits(lang: str, name: str, spreads: float) -> list[float]:
        """Limits by length; those of the whole language where a length is rare.

        A spread measured on n documents has a relative standard error of about
        1.8 / sqrt(n); two of them are added, so that few documents do not make
        the limit too strict.
        """
        out = []
        for length in range(LONGEST - SHORTEST + 1):
            near = [groups[key] for key in ((lang, length), (lang, None)) if key in groups]
            group = next((r for r in near if r[f"n_{name}"] >= MIN_DOCUMENTS), near[-1])
            if not group[f"n_{name}"]:  # no document is long enough to be judged
                out.append(1.0)
                continue
            low, middle = group[name]
            spread = (middle - low) * (1 + 3.6 / math.sqrt(group[f"n_{name}"]))
            out.append(middle + max(spreads * spread, MIN_MARGIN))
        return out

    return {
        lang: Reference(char_shares[lang], word_shares[lang], limits(lang, "char", CHAR_SPREADS), limits(lang, "word", WORD_SPREADS))
        for lang in char_shares
    }


def judge_documents(documents: DataFrame) -> DataFrame:
    """Every input row as ``document`` with its counts and the verdict ``kept``.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word, equal to an
    earlier line) and n_repeat_words (words in runs of eight that the text holds
    twice or more) describe the text; base_failed is true below 20 words or if
    more than 30 % of the words repeat. char_distance and word_distance are null
    where the text is too short, and word_distance also where the language has no
    reference; a null distance passes. A null text has no words and fails. Repeated rows are judged alike and
    an empty table gives an empty result.
    """
    references = language_references(documents)
    return _judged(_histograms(documents), references)


def _judged(rows: DataFrame, references: dict[str, Reference]) -> DataFrame:
    lines = F.filter(
        F.split(F.coalesce(F.col("document.text"), F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    rows = rows.withColumns({"lines": lines, "hashes": F.transform("words", lambda w: F.xxhash64(w))})
    rows = rows.withColumn("runs", F.when(F.size("hashes") > RUN_WORDS, word_runs(F.col("hashes"), RUN_WORDS)))
    # Runs with their starts, sorted by hash, only where some run occurs twice.
    ordered = F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("start")))),
    )
    rows = rows.withColumn("ordered", ordered)
    twice = F.filter(
        "ordered",
        lambda r, i: (r["run"] == F.get("ordered", i - 1)["run"]) | (r["run"] == F.get("ordered", i + 1)["run"]),
    )
    rows = rows.withColumn("starts", F.sort_array(F.transform(twice, lambda r: r["start"])))
    covered = F.transform(
        "starts",
        lambda at, i: F.least(F.lit(RUN_WORDS), F.coalesce(F.get("starts", i + 1) - at, F.lit(RUN_WORDS))),
    )
    rows = rows.select(
        "document", "char_shares", "word_shares",
        F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
    )

    def reference(part: str) -> Column:
        return _of_language(F.col("document.lang"), {lang: getattr(r, part) for lang, r in references.items()})

    long_enough = F.col("word_chars") >= MIN_CHARS
    rows = rows.withColumns(
        {
            "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
            "char_distance": F.when(long_enough, _distance(F.col("char_shares"), reference("char_shares"))),
            "word_distance": F.when(
                long_enough & (F.col("n_words") >= MIN_WORDS) & F.col("document.lang").isin(*references),
                _distance(F.col("word_shares"), reference("word_shares")),
            ),
        }
    )
    length = _length_class(F.col("n_words"))
    far = (F.col("char_distance") > F.get(reference("char_limits"), length)) | (
        F.col("word_distance") > F.get(reference("word_limits"), length)
    )
    return rows.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).drop("char_shares", "word_shares")
