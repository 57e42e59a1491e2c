"""Personal data in texts: known formats, and identifiers found by the words that introduce them.

Formats find e-mail and network addresses, card and phone numbers.  They are
the seeds: the word before a seed is a pattern, the tokens it introduces are
its instances.  A pattern that almost only introduces personal data marks its
other tokens, and these vouch for further patterns, until none is added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.components import written

LOCAL = r"[A-Za-z0-9._%+-]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A token that may be an identifier: it has a digit or an @.
TOKEN = r"(?:(?<![^\x20\x09-\x0D])|\G)[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"

TRUSTED = 0.8
SEEDS = 3


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check sum of payment card numbers: every second digit from the right counts double."""
    places = F.sequence(F.lit(1), F.length(number))

    def worth(k: Column) -> Column:
        digit = F.substring(F.reverse(number), k, F.lit(1)).cast("int")
        return F.when(k % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(places, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


#: Kind, what a text must contain for it, its format, and what a match must fulfil besides.  The formats only
#: start where a run of their first characters does, or at the end of a match, so long runs cost no retries.
KINDS: tuple[tuple[str, str, str, Callable[[Column], Column]], ...] = (
    ("email", "@", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    ("ip", ".", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    (
        "card",
        "",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda m: F.when(F.length(digits(m)).between(12, 19), passes_luhn(digits(m))).otherwise(False),
    ),
    ("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(9, 15)),
)

FOUND = "array<struct<start:int,kind:int,stop:int,token:string,before:string>>"


def matches(text: Column, pattern: str, kind: int, holds: Callable[[Column], Column], context: bool = False) -> Column:
    """Places of all matches that hold, from the matches and the text between them.

    With ``context`` also the last word before each.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    between = F.split(text, pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        stop = start + F.length(pair["match"])
        # Read backwards, the word comes first, so the rest of a long gap is not searched.
        word = F.lower(F.reverse(F.regexp_extract(F.reverse(pair["gap"]), r"^[\x20\x09-\x0D]*+([^\x20\x09-\x0D]++)", 1)))
        one = F.struct(
            start.alias("start"),
            F.lit(kind).alias("kind"),
            stop.alias("stop"),
            pair["match"].alias("token"),
            (word if context else F.lit(None).cast("string")).alias("before"),
        )
        kept = F.when(holds(pair["match"]), F.concat(state["found"], F.array(one))).otherwise(state["found"])
        return F.struct(stop.alias("at"), kept.cast(FOUND).alias("found"))

    pairs = F.filter(
        F.transform(F.arrays_zip(found.alias("match"), between.alias("gap")), lambda p: F.struct(p["match"].alias("match"), p["gap"].alias("gap"))),
        lambda p: p["match"].isNotNull(),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found"))
    return F.aggregate(pairs, start, step, lambda state: state["found"])


def known_formats(text: Column) -> Column:
    """All spans of the known formats, by start and kind."""
    none = F.array().cast(FOUND)
    parts = [
        F.when(F.contains(text, F.lit(sign)) if sign else F.lit(True), matches(text, pattern, k, holds)).otherwise(none)
        for k, (_, sign, pattern, holds) in enumerate(KINDS)
    ]
    return F.array_sort(F.concat(*parts))


def trusted_patterns(instances: DataFrame, trusted: float, seeds: int) -> DataFrame:
    """Patterns that introduce personal data: before, kind.

    ``instances`` has before, token and kind (NULL if no format knows the
    token).  A token is trusted if a format knows it or a trusted pattern
    introduces it; a pattern is trusted if it introduces at least ``seeds``
    different trusted tokens and they are at least the share ``trusted`` of
    all its tokens.  Its kind is the one that most of them have.  Trust only
    ever grows, and spreads until no new pattern is trusted.
    """
    pairs = written(instances.where("before != ''").groupBy("before", "token").agg(F.min("kind").alias("kind")), "patterns")
    known = pairs.where("kind is not null").select("token", F.struct(F.lit(0).alias("step"), "kind").alias("sure"))
    sure, count = known, 0
    while True:
        best = sure.groupBy("token").agg(F.min("sure")["kind"].alias("kind"))
        patterns = written(
            pairs.drop("kind")
            .join(best, "token", "left")
            .groupBy("before")
            .agg(F.count("kind").alias("sure"), F.count("*").alias("all"), F.mode("kind", True).alias("kind"))
            .where((F.col("sure") >= seeds) & (F.col("sure") / F.col("all") >= trusted))
            .select("before", "kind"),
            "patterns",
        )
        before, count = count, patterns.count()
        if count == before:
            return patterns
        found = pairs.drop("kind").join(patterns, "before")
        sure = known.unionByName(found.select("token", F.struct(F.lit(1).alias("step"), "kind").alias("sure")))


def find_personal_data(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    trusted: float = TRUSTED,
    seeds: int = SEEDS,
) -> DataFrame:
    """Personal data of every text: doc_id, text_key, base and more.

    ``base`` holds the spans of known formats, ``more`` those that trusted
    patterns add outside them; each span has start, kind (a place in KINDS)
    and stop, in characters with the end exclusive.  ``text_key`` is the hash
    of the text and tells rows that share an id apart.  One row for each row
    of ``df``; a NULL text is empty and its key is that of the empty text.
    Other columns are ignored.
    """
    rows = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    content = F.col("text")
    may = content.rlike("[0-9@]")
    none = F.array().cast(FOUND)
    scanned = written(
        rows.select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            F.when(may, known_formats(content)).otherwise(none).alias("base"),
            F.when(may, matches(content, TOKEN, 0, lambda m: F.lit(True), context=True)).otherwise(none).alias("tokens"),
        ),
        "personal-data",
    )
    # A token where a known span starts stands for that span, a seed of its kind; the span's other tokens
    # follow no word of the text.
    def instance(t: Column) -> Column:
        seed = F.get(F.filter("base", lambda b: (b["start"] < t["stop"]) & (t["start"] < b["stop"])), F.lit(0))
        return F.struct(
            t["start"].alias("start"),
            t["stop"].alias("stop"),
            F.coalesce(seed["token"], t["token"]).alias("token"),
            F.when(seed["start"] < t["start"], "").otherwise(t["before"]).alias("before"),
            seed["kind"].alias("kind"),
        )

    token = F.explode(F.transform("tokens", instance))
    tokens = scanned.select("text_key", token.alias("t")).select("text_key", "t.*")
    patterns = trusted_patterns(tokens.select("before", "token", "kind"), trusted, seeds)
    more = (
        tokens.where("kind is null")
        .drop("kind")
        .join(patterns, "before")
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_set(F.struct("start", "kind", "stop"))).alias("more"))
    )
    plain = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["kind"].alias("kind"), b["stop"].alias("stop")))
    return scanned.select("doc_id", "text_key", plain.alias("base")).join(more, "text_key", "left").select(
        "doc_id", "text_key", "base", F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,stop:int>>")).alias("more")
    )


def listed(spans: Column) -> Column:
    """Spans as text, kind:start:stop joined by commas."""
    names = F.array(*[F.lit(name) for name, *_ in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; spans that overlap give one mark."""
    names = F.array(*[F.lit(f"<{name}>") for name, *_ in KINDS])

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        marked = F.struct(span["stop"].alias("at"), F.concat(state["out"], before, F.get(names, span["kind"])).alias("out"))
        inside = F.struct(F.greatest(state["at"], span["stop"]).alias("at"), state["out"].alias("out"))
        return F.when(span["start"] >= state["at"], marked).otherwise(inside)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    )
