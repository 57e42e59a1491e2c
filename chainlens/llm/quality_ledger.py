"""Quality rules kept as a ledger: measurements and one bit for each rule a text fails.

Every rule is evaluated once.  A policy is a named set of rules, applied to
the stored bits, so a new policy or the effect of dropping a rule needs no
second look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
PHRASE_WORDS = 5

#: Rule name and when a text fails it, by its measurements; the place in the list is the bit.
RULES: tuple[tuple[str, Callable[[Column], Column]], ...] = (
    ("few_words", lambda m: m["n_words"] < 10),
    ("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    ("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    ("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    ("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    ("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
)

#: Policy name with its version, and the rules it applies.
POLICIES = {
    "base-1": ("few_words", "repeated_phrases"),
    "web-1": tuple(name for name, _ in RULES),
}


def bits(names: tuple[str, ...]) -> int:
    """The rules' bits as one number."""
    places = {name: k for k, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in names)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_phrase_words(words: Column, size: int = PHRASE_WORDS) -> Column:
    """Words of an array that lie in a run of ``size`` words found at least twice in it."""

    def places(hashes: Column) -> Column:
        # Sorted by hash, equal runs are neighbours.
        pairs = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        marked = let(
            pairs,
            lambda s: F.transform(
                s,
                lambda p, k: F.when(
                    (p["h"] == F.get(s, k + 1)["h"]) | ((k > 0) & (p["h"] == F.get(s, k - 1)["h"])), p["k"]
                ),
            ),
        )
        return F.sort_array(F.filter(marked, lambda k: k.isNotNull()))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda k, n: F.least(F.lit(size), F.coalesce(F.get(starts, n + 1) - k, F.lit(size))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda k: F.xxhash64(*[F.get(words, k + n) for n in range(size)]),
    )
    found = let(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), let(places(h), covered)).otherwise(0),
    )
    return F.when(F.size(words) >= size, found).otherwise(0).cast("long")


def measured(text: Column) -> Column:
    """All measurements of a text as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, BLANKS), "")
    of_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).alias("different")))

    def joined(w: Column, x: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
            x["n"].alias("n_lines"),
            (x["n"] - x["different"]).alias("n_dup_lines"),
            repeated_phrase_words(w).alias("n_repeat_words"),
        )

    return let(words, lambda w: let(of_lines, lambda x: joined(w, x)))


def failed_rules(measurements: Column) -> Column:
    """One bit for each rule that measurements fail."""
    bit = (F.when(fails(measurements), 1 << k).otherwise(0) for k, (_, fails) in enumerate(RULES))
    return sum(bit, F.lit(0)).cast("int")


def ledger(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measurements and failed rules of every text.

    Returns doc_id, n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words and failed, a number with the bit of each rule the text
    fails; one row for each row of ``df``.  Words are what blanks and control
    characters separate.  Lines without a word are not counted.  A NULL text
    is measured as an empty one.  Other columns are ignored.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = df.select(F.col(f"`{doc_id}`").alias("doc_id"), measured(content).alias("m"))
    return rows.select("doc_id", "m.*", failed_rules(F.col("m")).alias("failed"))


def accepted(df: DataFrame, policy: str, text: str = "text") -> DataFrame:
    """The rows whose text meets a policy, with all their columns; a NULL text counts as empty."""
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return df.where(passes(let(measured(content), failed_rules), policy))


def passes(failed: Column, policy: str) -> Column:
    """Whether a text with these failures meets a policy."""
    return failed.bitwiseAND(bits(POLICIES[policy])) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy, the texts that fail it and those that no other rule of it rejects.

    One row for each rule, also over an empty ledger: rule, failing, failing_alone.
    """
    names = POLICIES[policy]
    own = F.col("failed").bitwiseAND(bits(names))
    counts = entries.agg(
        *[F.count_if(own.bitwiseAND(bits((name,))) != 0).alias(name) for name in names],
        *[F.count_if(own == bits((name,))).alias(f"{name}_alone") for name in names],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("failing"), F.col(f"{n}_alone").alias("failing_alone")) for n in names])
    )
    return counts.select(rows.alias("row")).select("row.*")
