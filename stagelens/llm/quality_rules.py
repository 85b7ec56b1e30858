"""Quality rules for documents: one threshold table compiled into one projection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8

# Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Polish and Russian.
STOP_WORDS = (
    "the of and to in is that it was for on are with as at by from or an be this have not "
    "der die das und ist nicht ein eine von mit den im zu auf für "
    "le la les et est un une des du que dans pour en au "
    "el los las y es una del por con para se lo "
    "il di che è un per non sono della gli "
    "o os e do da em um uma não com "
    "het een van en dat niet zijn op te "
    "w i na z się nie jest do że "
    "и в не на что с он как это по из к но"
).split()

# Letters of other scripts than Latin and Cyrillic, for which there are no function words here.
OTHER_SCRIPTS = r"[\u0370-\u03FF\u0530-\u1DFF\u3040-\uD7AF]"
# Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"

# (measure, least, most); None leaves a side open.  A document is kept if all hold.
RULES = (
    ("n_words", 20, None),
    ("repeat_word_ratio", None, 0.30),
    ("mean_word_chars", 2.0, 12.0),
    ("symbol_ratio", None, 0.10),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.50),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), body).getItem(0)


def _joined(distance: int, hashes: Column) -> Column:
    return F.zip_with(hashes, F.slice(hashes, distance + 1, F.size(hashes)), lambda x, y: F.xxhash64(x, y))


def window_keys(words: Column) -> Column:
    """Hashes of all windows of eight words."""
    windows, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW_WORDS:  # join the hashes of neighbours: windows of 2, 4 and 8 words
        windows = _let(windows, partial(_joined, width))
        width *= 2
    return F.slice(windows, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))


def repeated_words(keys: Column) -> Column:
    """Words inside the windows whose key occurs twice or more in ``keys``."""

    def places(s: Column) -> Column:
        again = F.filter(s, lambda x, n: (F.get(s, n - 1)["k"] == x["k"]) | (F.get(s, n + 1)["k"] == x["k"]))
        return F.array_sort(F.transform(again, lambda x: x["i"]))

    def total(at: Column) -> Column:
        steps = F.transform(at, lambda p, n: F.least(F.coalesce(F.get(at, n + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    placed = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(_let(_let(placed, places), total))


def text_measures(text: Column, words: Column, lines: Column, windows: Column) -> list[Column]:
    """Counts that the rules are made of: from a text, its words, its lines with a word, its window keys."""
    return [
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        repeated_words(windows).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: w.isin(STOP_WORDS + [w.capitalize() for w in STOP_WORDS]))).cast("long").alias("n_stop_words"),
        F.regexp_count(text, F.lit(OTHER_SCRIPTS)).cast("long").alias("n_other_script"),
        F.regexp_count(text, F.lit(UNSPACED)).cast("long").alias("n_unspaced"),
    ]


def measured_ratios() -> dict[str, Column]:
    """The measures that rules may name, from the counts of :func:`text_measures`.

    In scripts without spaces two letters count as a word.  A text mostly in a script without
    function words here has no ``stop_word_ratio``, so no rule about it is broken.
    """
    length = F.greatest("n_words", F.floor(F.col("n_unspaced") / 2))
    words, chars = F.greatest(length, F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "n_words": length,
        "mean_word_chars": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / chars,
        "stop_word_ratio": F.when(2 * F.col("n_other_script") <= chars, F.col("n_stop_words") / words),
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_word_ratio": F.col("n_repeat_words") / words,
    }


def compile_rules(rules: Sequence[tuple[str, float | None, float | None]]) -> Column:
    """An array with the names of the rules that a document breaks, as ``measure<least`` or ``measure>most``."""
    measures, broken = measured_ratios(), []
    for name, least, most in rules:
        if least is not None:
            broken.append(F.when(measures[name] < least, F.lit(f"{name}<{least}")))
        if most is not None:
            broken.append(F.when(measures[name] > most, F.lit(f"{name}>{most}")))
    return F.array_compact(F.array(*broken))


def apply_quality_rules(docs: DataFrame, rules: Sequence[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """``docs`` with the counts of :func:`text_measures`, ``broken_rules`` and ``kept``.

    Words are runs of characters other than ASCII white space; a duplicate line holds a
    word and equals an earlier line.  A missing or empty text has no words.  Every
    text is measured whole, in one pass without a shuffle or a user function.  Columns
    of ``docs`` that bear a result's name are replaced.
    """
    own = [c for c in docs.columns if c not in {*_COUNTS, "broken_rules", "kept"}]
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "").alias("words")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines")
    split = docs.select(F.struct(*own).alias("row"), text.alias("text"), words, lines)
    split = split.withColumn("windows", window_keys(F.col("words")))
    measured = split.select("row", *text_measures(*map(F.col, ("text", "words", "lines", "windows"))))
    measured = measured.select(*[F.col("row").getField(c).alias(c) for c in own], *_COUNTS, compile_rules(rules).alias("broken_rules"))
    return measured.withColumn("kept", F.size("broken_rules") == 0)


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words", "n_stop_words", "n_other_script", "n_unspaced")


def keep_good_documents(docs: DataFrame, rules: Sequence[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """The rows of ``docs`` that break no rule, with the columns they came with."""
    measured = apply_quality_rules(docs.select(F.struct(*docs.columns).alias("_row"), F.col("text")), rules)
    # No row or one: a filter would move below the counts and work each of them out again.
    return measured.select(F.inline(F.when(F.col("kept"), F.array("_row")))).select(*docs.columns)
