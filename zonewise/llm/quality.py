"""Quality rules: thresholds on text statistics, compiled into one projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.llm.columns import SPACED_WORD, covered, let, pack, unpack, window_hashes, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it was for be with as by on a "
    "der die das und zu den von mit ist im ein sich auf für "
    "le la les et de un une du en que qui pour dans sur au "
    "el los las y del se con por para su lo al no es"
).split()
SYMBOLS = r"[#*$%&|<>]"


class Rule(NamedTuple):
    """``statistic`` must lie within ``least`` and ``most`` from ``min_words`` words on."""

    name: str
    statistic: str
    least: float | None = None
    most: float | None = None
    min_words: int = 0


#: Every document must satisfy these two.
BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_passages", "repeat_share", most=0.2),
)
RULES = (
    Rule("word_length", "mean_word_chars", least=2, most=15),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("duplicate_lines", "duplicate_line_share", most=0.3),
    Rule("ellipsis_lines", "ellipsis_line_share", most=0.3),
    Rule("bullet_lines", "bullet_line_share", most=0.9),
    Rule("shouting", "capital_share", most=0.4),
    Rule("no_stop_words", "stop_word_share", least=0.02, most=0.9, min_words=50),
)


def _repeated_words(tokens: Column, size: int = 5) -> Column:
    """Words inside windows of ``size`` words that occur at least twice."""
    def spans_of_repeats(ordered: Column) -> Column:
        at = F.filter(
            F.sequence(F.lit(0), F.size(ordered) - 1),
            lambda i: F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
            | F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, i + 1)["h"], F.lit(False)),
        )
        spans = F.transform(at, lambda i: F.struct(F.get(ordered, i)["pos"].alias("pos"), F.lit(size).alias("n")))
        return covered(F.sort_array(spans))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("pos"))))
        # Most texts repeat no window; those need no sort.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(ordered, spans_of_repeats)
        )

    word_hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return let(word_hashes, lambda hashes: let(window_hashes(hashes, size), count))


def text_statistics(text: Column) -> Column:
    """Struct of the counts and ratios that the rules test."""
    text = F.coalesce(text, F.lit(""))

    def statistics(both: Column) -> Column:
        tokens, lines = both["tokens"], both["lines"]
        n, n_lines = F.size(tokens), F.greatest(F.size(lines), F.lit(1))
        per_word = F.greatest(n, F.lit(1))

        def share(of: Column, test) -> Column:
            return F.size(F.filter(of, test))

        counts = F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
            (share(lines, lambda x: x.rlike(r"(\.\.\.|…)\s*$")) / n_lines).alias("ellipsis_line_share"),
            (share(lines, lambda x: x.rlike(r"^\s*[-*•]\s")) / n_lines).alias("bullet_line_share"),
            (share(tokens, lambda w: w.isin(STOP_WORDS)) / per_word).alias("stop_word_share"),
            (F.regexp_count(text, F.lit(r"\p{Lu}")) / F.greatest(F.length(text), F.lit(1))).alias("capital_share"),
            per_word.alias("per_word"),
            n_lines.alias("n_lines"),
        )
        return let(
            counts,
            lambda c: c.withField("mean_word_chars", c["word_chars"] / c["per_word"])
            .withField("symbols_per_word", c["n_symbols"] / c["per_word"])
            .withField("repeat_share", c["n_repeat_words"] / c["per_word"])
            .withField("duplicate_line_share", c["n_dup_lines"] / c["n_lines"]),
        )

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(SPACED_WORD))
    return let(F.struct(words(text).alias("tokens"), lines.alias("lines")), statistics)


def failed_rules(statistics: Column, rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that the statistics break, in the order of the table."""
    def broken(rule: Rule) -> Column:
        value, out = statistics[rule.statistic], F.lit(False)
        if rule.least is not None:
            out = out | (value < rule.least)
        if rule.most is not None:
            out = out | (value > rule.most)
        return F.when(out & (statistics["n_words"] >= rule.min_words), F.lit(rule.name))

    return F.array_compact(F.array(*[broken(rule) for rule in rules]))


def apply_quality_rules(
    docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Add ``statistics``, ``base_failed``, ``failed`` (rule names) and ``kept``.

    One projection without a shuffle: each text is split once, and every rule
    is a comparison on the resulting struct. NULL and empty texts have no
    words and fail for their length. Repeated rows get equal verdicts. Columns
    of ``docs`` pass through, except those named as an added one.
    """
    # In a generator, since a filter on the verdict would otherwise move before
    # this step and compute the statistics again for every rule.
    judged = pack(docs).select("row", F.explode_outer(F.array(text_statistics(F.col("row.text")))).alias("found"))
    failed = F.concat(failed_rules(F.col("found"), base), failed_rules(F.col("found"), rules))
    return unpack(
        judged,
        statistics=F.col("found"),
        base_failed=F.size(failed_rules(F.col("found"), base)) > 0,
        failed=failed,
        kept=F.size(failed) == 0,
    )
