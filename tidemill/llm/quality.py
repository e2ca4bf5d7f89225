"""Rejecting junk text with a table of thresholds.

:data:`THRESHOLDS` names a measure of the text and the range it must lie in.
:func:`judge` compiles the table into one Spark projection: every measure is a
Catalyst expression over the row's own text, so nothing is shuffled and no
Python runs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import BLANK_CLASS, BLANKS, bind

WINDOW = 8

#: Frequent function words of languages in Latin script.  Texts in other scripts are not measured by them.
STOP_WORDS = (
    "the of and to in is that for with was as are on be by an it at this from or "  # English
    "der die das und ist nicht mit von den im ein eine zu des sich auf für "  # German
    "le la les et est une dans pour que qui pas sur du un au "  # French
    "el los las de en y con por del se una al no "  # Spanish
    "não uma para com mais como dos das foi são "  # Portuguese
    "che di il per non sono della nel gli anche "  # Italian
    "het een van dat niet voor zijn op te aan "  # Dutch
    "och att det som är på för med inte av "  # Swedish
    "og på er som ikke til har jeg "  # Danish and Norwegian
    "nie się jest na że jak ale był "  # Polish
    "že je na se by jako ale "  # Czech
    "ve bir bu için ile çok daha gibi "  # Turkish
    "ja on ei että se oli hän "  # Finnish
    "és hogy nem egy az volt "  # Hungarian
    "și nu în cu care este "  # Romanian
    "và là của có không được "  # Vietnamese
    "yang dan dengan untuk tidak ini itu"  # Indonesian
).split()


class Threshold(NamedTuple):
    """``measure`` must lie between ``least`` and ``most``, both included."""

    measure: str
    least: float | None
    most: float | None


#: What a kept text must satisfy besides the base checks.
THRESHOLDS = (
    Threshold("mean_word_chars", 1.5, 25.0),  # characters a word
    Threshold("symbols_per_word", None, 0.1),  # of #*$%&|<>
    Threshold("mark_share", None, 0.12),  # of a text's characters, those that are no letter, digit or blank
    Threshold("stop_word_share", 0.02, None),  # of the words
    Threshold("repeated_line_share", None, 0.6),  # of the lines that hold a word
)


def _words(text: Column) -> Column:
    for blank in BLANKS[1:]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")  # one plain blank is split on without a regex


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of :data:`WINDOW` words that the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        # sorting (hash, start) brings equal windows together; those starts, in order, cover the words
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = lambda s: F.filter(s, lambda e, i: F.coalesce(F.get(s, i - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == e["h"], F.lit(False)))
        starts = F.array_sort(F.transform(bind(by_hash, twins), lambda e: e["i"]))
        steps = lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(bind(starts, steps), F.lit(0), lambda total, step: total + step)

    windows = lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))
    hashes = bind(F.transform(words, lambda w: F.xxhash64(w)), windows)
    whole = F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return bind(whole, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _lines(text: Column) -> Column:
    """(lines that hold a word, those of them equal to an earlier one)."""
    filled = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{BLANK_CLASS}]"))
    return bind(filled, lambda l: F.struct(F.size(l).alias("filled"), (F.size(l) - F.size(F.array_distinct(l))).alias("repeated")))


def verdict(text: Column, thresholds: tuple[Threshold, ...] = THRESHOLDS, least_words: int = 20, most_repeated: int = 30) -> Column:
    """Measures of ``text`` and whether it is kept, as one struct; see :func:`judge`."""
    text = F.coalesce(text, F.lit(""))

    def measured(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("stops"),
        )

    facts = F.struct(
        bind(_words(text), measured).alias("words"),
        _lines(text).alias("lines"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, rf"[\p{{L}}\p{{M}}\p{{N}}{BLANK_CLASS}]+", "")).alias("marks"),
    )

    # looked at only where stop words are rare
    other_script = F.length(F.regexp_replace(text, r"\P{L}|\p{IsLatin}", "")) * 2 > F.length(F.regexp_replace(text, r"\P{L}+", ""))

    def judged(f: Column) -> Column:
        w, lines = f["words"], f["lines"]
        measures = {
            "mean_word_chars": F.try_divide(w["word_chars"], w["n_words"]),
            "symbols_per_word": F.try_divide(f["n_symbols"], w["n_words"]),
            "mark_share": F.try_divide(f["marks"], w["word_chars"]),
            "stop_word_share": F.when((w["stops"] * 50 >= w["n_words"]) | ~other_script, F.try_divide(w["stops"], w["n_words"])),
            "repeated_line_share": F.try_divide(lines["repeated"], lines["filled"]),
        }
        broken = []
        for t in thresholds:
            m, out = measures[t.measure], F.lit(False)
            if t.least is not None:
                out = out | (m < t.least)
            if t.most is not None:
                out = out | (m > t.most)
            broken.append(F.when(F.coalesce(out, F.lit(False)), F.lit(t.measure)))
        base = (w["n_words"] < least_words) | (100 * w["n_repeat_words"] > most_repeated * w["n_words"])
        failed = F.array_compact(F.array(*broken))
        return F.struct(
            w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"), f["n_symbols"].alias("n_symbols"),
            lines["repeated"].cast("long").alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
            base.alias("base_failed"), (~base & (F.size(failed) == 0)).alias("kept"), failed.alias("failed"),
        )

    return bind(facts, judged)


def judge(docs: DataFrame, id_column: str = "doc_id", **limits) -> DataFrame:
    """Measure every text and decide whether it stays.

    Returns ``id_column``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under
    ``least_words`` words, or more than ``most_repeated`` per cent of them in repeated
    8-word windows), ``kept`` and ``failed`` (the measures out of range).
    One row for each input row: repeated rows are judged alike, a null or blank
    text counts as no words and fails, other columns are ignored.
    """
    return docs.select(F.col(id_column), verdict(F.col("text"), **limits).alias("v")).select(id_column, "v.*")


def keep_good(docs: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns."""
    return docs.filter(verdict(F.col("text"), **limits)["kept"])
