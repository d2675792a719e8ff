r"""Quality rules for documents, in DataFrame functions only.

Base rules: a document needs 50 words, and at most half of its words may lie in repeated three-word
windows. Beyond these, a document's distributions must resemble those of a language: the shares of its
character classes and of common words are compared with references per language, taken from the whole
corpus, by Jensen-Shannon distance (base 2, from 0 to 1). A document is as far off as from the nearest
large language or its own, since its language column may be missing or wrong. Documents of languages with too few
words for a reference are compared by character classes alone, also with the whole corpus. Word distances are relative to what a text
without any common word would get from the same language, which is 1. Short texts give noisy shares, so the
comparison has a minimum length, and the limit for words falls with the length.

Words are runs of characters other than ASCII white space (``[^\x20\x09-\x0D]+``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.llm.tables import keep

BLANKS = r"[\x20\x09-\x0D]+"
CHARACTER_CLASSES = ("letters", "capitals", "digits", "blanks", "punctuation", "symbols")


@dataclass(frozen=True)
class Rules:
    """Thresholds. The distances lie in gaps between running text and boilerplate, tables or symbol noise."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_compared_words: int = 50
    max_class_distance: float = 0.26
    # The limit for words is this plus the noise over the square root of the number of words: 0.93 at 50 words, 0.71 at 1,000.
    max_word_distance: float = 0.65
    word_noise: float = 2.0
    # A word is common when it makes up this share of a language's words, so a language has 200 at most.
    common_word_share: float = 0.005
    # Common words need this share of a language together, or its texts cannot be told by them (scripts without blanks).
    least_common_share: float = 0.1
    # Every document is compared with the languages that make up this share of the corpus, 100 at most.
    language_share: float = 0.01
    # Any other language with this many words is a reference for its own documents and those without language.
    language_words: int = 10_000


@dataclass(frozen=True)
class LanguageReference:
    language: str
    classes: tuple[float, ...]
    words: dict[str, float]


@dataclass(frozen=True)
class References:
    """Distributions to compare documents with.

    ``large`` are the languages for every document, ``pooled`` the character classes of the whole corpus. ``others`` holds the
    references of smaller languages by ``lang``, and all of them where that is null; it is None if there are none.
    """

    large: list[LanguageReference]
    pooled: tuple[float, ...]
    others: DataFrame | None


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words inside ``width``-word windows that occur more than once, first occurrence included.

    Windows are compared by 64-bit hash. Positions are sorted by hash, so the cost is n log n for any text.
    """
    hashes = F.slice(F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, width)])),
                     F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(0)))

    def covered(hashed: Column) -> Column:
        placed = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(ordered: Column) -> Column:
            def same(one: Column, at: Column) -> Column:
                return F.coalesce(F.get(ordered, at)["h"] == one["h"], F.lit(False))

            return F.filter(ordered, lambda one, k: same(one, k - 1) | same(one, k + 1))

        positions = F.sort_array(F.transform(bind(placed, repeated), lambda one: one["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        total = F.aggregate(positions, start, lambda sum_, i: F.struct(
            (sum_["n"] + i + width - F.greatest(i, sum_["end"])).alias("n"), (i + width).alias("end")))
        return F.when(F.size(F.array_distinct(hashed)) == F.size(hashed), 0).otherwise(total["n"])

    return F.when(F.size(words) <= width, 0).otherwise(bind(hashes, covered)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def matching_chars(text: Column, chars: str) -> Column:
    """Number of characters that match a character class of a regular expression."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{chars}+", ""))


def measured(docs: DataFrame, text: str, language: str | None) -> DataFrame:
    """``row`` (the input's columns), ``lang``, ``words`` and the counts the rules use. Null text is empty."""
    lang = F.col(language).cast("string") if language else F.lit(None).cast("string")
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), lang.alias("lang"), body.alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text")))
    rows = rows.withColumn("solid", F.array_join("words", ""))
    solid, n = F.col("solid"), F.length("solid")
    rows = rows.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": n.cast("long"),
        "n_symbols": matching_chars(solid, "[#*$%&|<>]").cast("long"),
        "capitals": matching_chars(solid, r"\p{Lu}"),
        "digits": matching_chars(solid, r"\p{N}"),
        "other": matching_chars(solid, r"[^\p{L}\p{M}\p{N}]"),
        "punctuation": matching_chars(solid, r"[.,;:!?'\"()-]"),
        "blanks": F.length("text") - n,
    })
    letters = F.col("word_chars") - F.col("digits") - F.col("other") - F.col("capitals")
    symbols = F.col("other") - F.col("punctuation")
    counts = (letters, F.col("capitals"), F.col("digits"), F.col("blanks"), F.col("punctuation"), symbols)
    return rows.withColumn("classes", F.array(*[c.cast("double") for c in counts])).drop(
        "solid", "capitals", "digits", "other", "punctuation", "blanks")


def language_references(docs: DataFrame, text: str = "text", language: str = "lang", rules: Rules = Rules()) -> References:
    """Character-class and common-word shares of each language, counted over all documents.

    Only the large languages reach the driver: 100 of 200 words at most.
    """
    sums = [F.sum(F.get("classes", F.lit(i))).alias(c) for i, c in enumerate(CHARACTER_CLASSES)]
    totals = keep(measured(docs, text, language).groupBy("lang").agg(F.sum("n_words").alias("n_words"), *sums), "language-totals")
    whole = totals.agg(F.sum(F.when(F.col("lang").isNotNull(), F.col("n_words"))).alias("n_words"),
                       *[F.sum(c).alias(c) for c in CHARACTER_CLASSES]).first()
    if not whole["n_words"]:
        return References([], class_shares(whole), None)
    is_large = F.col("n_words") >= rules.language_share * whole["n_words"]
    chosen = totals.filter(F.col("lang").isNotNull() & (is_large | (F.col("n_words") >= rules.language_words)))
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = docs.select(F.col(language).cast("string").alias("lang"), F.explode(words_of(body)).alias("word"))
    counts = words.groupBy("lang", "word").count().join(F.broadcast(chosen.select("lang", "n_words")), "lang")
    common = counts.filter(F.col("count") >= F.col("n_words") * rules.common_word_share).filter(F.col("word").rlike(r"^\p{L}+$"))
    common = keep(common.select("lang", "word", "n_words", (F.col("count") / F.col("n_words")).alias("share")), "common-words")
    large = {t["lang"]: t for t in chosen.filter(is_large).collect()}
    found: dict[str, dict[str, float]] = {lang: {} for lang in large}
    for row in common.filter(is_large).collect():
        found[row["lang"]][row["word"]] = row["share"]
    return References([LanguageReference(lang, class_shares(large[lang]), dict(sorted(found[lang].items()))) for lang in sorted(large)],
                      class_shares(whole), smaller_references(chosen.filter(~is_large), common))


def class_shares(sums: Row) -> tuple[float, ...]:
    counts = [sums[c] or 0.0 for c in CHARACTER_CLASSES]
    return tuple(n / max(1.0, sum(counts)) for n in counts)


def smaller_references(totals: DataFrame, common: DataFrame) -> DataFrame | None:
    """``lang`` and ``others``, an array with the language's reference. The row without language has those of all."""
    if totals.isEmpty():
        return None
    listed = common.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("word", "share"))).alias("common"))
    size = sum((F.col(c) for c in CHARACTER_CLASSES), F.lit(0.0))
    shares = F.coalesce("common.share", F.array().cast("array<double>"))
    rows = totals.join(listed, "lang", "left").select("lang", F.struct(
        F.array(*[F.col(c) / F.greatest(size, F.lit(1.0)) for c in CHARACTER_CLASSES]).alias("classes"),
        F.coalesce("common.word", F.array().cast("array<string>")).alias("words"),
        F.concat(shares, F.array(1 - total_of(shares))).alias("shares"),
    ).alias("other"))
    everything = rows.agg(F.collect_list("other").alias("others")).select(F.lit(None).cast("string").alias("lang"), "others")
    return keep(rows.select("lang", F.array("other").alias("others")).unionByName(everything), "smaller-languages")


def total_of(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def divergence(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two distributions over the same classes."""
    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return (F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
                + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0))

    return F.sqrt(F.greatest(total_of(F.zip_with(shares, reference, part)) / 2, F.lit(0.0)))


def numbers(values: Iterable[float]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<double>")


def distance_without_common_words(common_share: float) -> float:
    """Distance of a text without common words from a language where they have this share."""
    rest = 1 - common_share
    return math.sqrt((common_share + math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest > 0 else 0)) / 2)


def with_distances(rows: DataFrame, references: References, rules: Rules = Rules()) -> DataFrame:
    """Add ``class_distance`` and ``word_distance``, each to the nearest language.

    There is no word distance for texts of languages without reference, and for those that are or may be in a language without
    enough common words.
    """
    large = references.large
    worded = [r for r in large if sum(r.words.values()) >= rules.least_common_share]
    wordless = [r.language for r in large if r not in worded]
    vocabulary = sorted({w for r in worded for w in r.words})
    at = {w: i for i, w in enumerate(vocabulary)}
    # Common words, each between two spaces of its own, so that a replacement counts them.
    kept = F.concat(F.lit(" "), F.array_join(F.filter("words", lambda w: w.isin(vocabulary)), "  "), F.lit(" "))
    rows = rows.withColumn("common", kept if vocabulary else F.lit(""))

    def occurrences(word: str) -> Column:
        less = F.length(F.replace(F.col("common"), F.lit(f" {word} "), F.lit("")))
        return (F.length("common") - less) / (len(word) + 2) / F.greatest("n_words", F.lit(1))

    rows = rows.withColumns({
        "shares": F.array(*[occurrences(w) for w in vocabulary]).cast("array<double>"),
        "classes": bind(total_of(F.col("classes")), lambda all_: F.transform("classes", lambda c: c / F.greatest(all_, F.lit(1.0)))),
    })

    def word_distance(reference: LanguageReference) -> Column:
        own = F.array(*[F.get("shares", F.lit(at[w])) for w in reference.words])
        rest = F.greatest(1 - total_of(own), F.lit(0.0))
        share = sum(reference.words.values())
        return divergence(F.concat(own, F.array(rest)), numbers([*reference.words.values(), 1 - share])) / distance_without_common_words(share)

    classes, none = F.col("classes"), F.lit(None).cast("double")
    by_class = F.array_min(F.array(none, *[divergence(classes, numbers(r.classes)) for r in large]))
    by_word = F.array_min(F.array(none, *map(word_distance, worded)))
    silent = F.col("lang").isNull() | F.col("lang").isin(wordless) if wordless else F.lit(False)
    known = F.col("lang").isNull() | F.col("lang").isin([r.language for r in large]) if large else F.lit(False)
    if references.others is not None:
        others = F.broadcast(references.others.withColumnRenamed("lang", "other_lang"))
        rows = rows.join(others, F.col("lang").eqNullSafe(F.col("other_lang")), "left").drop("other_lang")

        def other_word_distance(other: Column) -> Column:
            own = F.transform(other["words"], lambda w: 1 - F.size(F.filter("words", lambda x: x != w)) / F.greatest("n_words", F.lit(1)))
            none_found = F.concat(F.transform(other["words"], lambda w: F.lit(0.0)), numbers([1.0]))
            found = bind(own, lambda p: F.concat(p, F.array(F.greatest(1 - total_of(p), F.lit(0.0)))))
            return divergence(found, other["shares"]) / divergence(none_found, other["shares"])

        smaller = F.col("others")
        by_class = F.least(by_class, F.array_min(F.transform(smaller, lambda o: divergence(classes, o["classes"]))))
        silent |= F.coalesce(F.exists(smaller, lambda o: F.element_at(o["shares"], -1) > 1 - rules.least_common_share), F.lit(False))
        by_word = F.when(~silent, F.least(by_word, F.array_min(F.transform(smaller, other_word_distance))))
        known |= smaller.isNotNull()
    return rows.withColumns({
        "class_distance": F.when(known, by_class).otherwise(F.least(by_class, divergence(classes, numbers(references.pooled)))),
        "word_distance": F.when(known & ~silent, by_word),
    }).drop("common", "shares", "others")


def judge(docs: DataFrame, references: References, text: str = "text", language: str | None = "lang",
          rules: Rules = Rules()) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns ``row`` (a struct of the input's columns, so no name can clash), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``class_distance``, ``word_distance``, ``base_failed`` and
    ``kept``. Null and empty texts have no words and fail the base rules. Texts under the minimum length
    are judged by the base rules alone.
    Each row is judged by itself: repeated rows get the same verdict, an empty table gives an empty one.
    """
    rows = measured(docs, text, language)
    rows = rows.withColumns({"n_dup_lines": repeated_lines(F.col("text")), "n_repeat_words": repeated_window_words(F.col("words"))})
    rows = with_distances(rows, references, rules)
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    comparable = F.col("n_words") >= rules.min_compared_words
    far = (F.col("class_distance") > rules.max_class_distance) | (F.col("word_distance") > rules.max_word_distance + rules.word_noise / F.sqrt("n_words"))
    rows = rows.withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & ~F.coalesce(comparable & far, F.lit(False))
    found = ("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed")
    # Rows pass through a generator, since the optimizer would copy all of these expressions into a filter on a plain column.
    return rows.select(F.inline_outer(F.array(F.struct(*found, kept.alias("kept")))))
