"""Encoding, near-duplicates, rules, scores, personal data and leaks against plain Python."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from chainlens.llm import decontamination, hash_tables, ngram_model, personal_data, quality_ledger
from chainlens.llm.components import components
from chainlens.llm.decontamination import find_items
from chainlens.llm.piece_encoding import encode_and_decode
from chainlens.llm.simhash_dedup import forest, group_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_ids_and_text_equal_the_library(spark, documents, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    # Made-up texts with markers, control characters and symbols of the model.
    odd = ["  a b \n c ", "▁a ▁b", "a▁b", " ▁ ", "</s> x<unk>", "ﬁ ① Ａ", "\x00a", "的 字  "]
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 900)), "doc_id long, text string"))
    got = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in encode_and_decode(rows, model).collect())
    want = Counter()
    for doc, text in [*texts, *enumerate(odd, 900)]:
        ids = library.encode(text or "", add_eos=True)
        want[doc, tuple(ids), library.decode(ids)] += 1
    assert got == want
    assert encode_and_decode(documents.where("false"), model).collect() == []


def test_near_duplicate_groups_equal_all_pairs(documents, texts):
    prints = []
    for doc, text in texts:
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((t[0] for t, h in zip(texts, group) if h == g and t[0] is not None), default=None) for g in group}
    want = Counter((doc, p, least[g]) for (doc, _), p, g in zip(texts, prints, group))
    got = Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in group_near_duplicates(documents).collect())
    assert got == want
    assert group_near_duplicates(documents.where("false")).collect() == []


def test_chains_find_all_close_fingerprints():
    rng = random.Random(5)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            b ^= 1 << bit
        pair = np.array([a, b], np.uint64)
        assert any(list(forest(pair, first, 4)) for first in range(5))


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(k, k + 1) for k in range(50)] + [(1000, k) for k in range(1001, 1200)] + [(7, 7), (None, 3), (5, None), (2, 1), (2, 1)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(51)} | {k: 1000 for k in range(1000, 1200)}


def test_ledger_measures_rules_and_ablation(documents, texts):
    entries = quality_ledger.ledger(documents)
    got = Counter(tuple(r)[:7] for r in entries.collect())
    want = Counter()
    for doc, text in texts:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = set()
        for k in range(len(words) - 4):
            if runs[tuple(words[k : k + 5])] > 1:
                repeated.update(range(k, k + 5))
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        want[doc, len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)] += 1
    assert got == want
    counts = {r.rule: (r.failing, r.failing_alone) for r in quality_ledger.ablation(entries, "base-1").collect()}
    few = quality_ledger.bits(("few_words",))
    assert counts["few_words"][0] == entries.where(F.col("failed").bitwiseAND(few) != 0).count() > 0
    accepted = quality_ledger.accepted(documents, "web-1")
    assert accepted.columns == documents.columns
    assert accepted.count() == entries.where("failed = 0").count()
    assert [r.failing for r in quality_ledger.ablation(entries.where("false"), "web-1").collect()] == [0] * 6


def test_scores_equal_the_textbook_formula(documents, texts):
    model = ngram_model.fit(documents)
    texts_of = [[*WORD.findall(lower(text)), "</end>"] for _, text in texts]
    single = Counter(w for words in texts_of for w in words)
    pairs = Counter(p for words in texts_of for p in zip(["<start>", *words], words))
    before = Counter(w for _, w in pairs)

    def give_up(counts):
        return ngram_model.discounts(np.array([sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]))

    high, low, total, rest = give_up(pairs), give_up(before), Counter(), defaultdict(float)
    for (first, _), count in pairs.items():
        total[first] += count
        rest[first] += high[min(count, 3)]
    spare = sum(low[min(c, 3)] for c in before.values()) / len(pairs) / (len(single) + 1)

    def chance(first, word):
        alone = (before[word] - low[min(before[word], 3)]) / len(pairs) + spare
        if not total[first]:
            return alone
        count = pairs[first, word]
        return (count - high[min(count, 3)]) / total[first] + rest[first] / total[first] * alone

    assert math.isclose(sum(chance("the", w) for w in single) + chance("the", "never seen"), 1)
    got = sorted((r.n_tokens, round(r.score, 6)) for r in ngram_model.score(documents, model).collect())
    want = [sum(math.log10(chance(a, b)) for a, b in zip(["<start>", *words], words)) for words in texts_of]
    assert got == sorted((len(words), round(x, 6)) for words, x in zip(texts_of, want))
    # A model of nothing still scores, and a larger corpus predicts its own kind better than single words do.
    empty = ngram_model.score(documents, ngram_model.fit(documents.where("false"))).first()
    assert empty.n_known == 0 and empty.score == 0.0
    half = ngram_model.fit(documents.where("doc_id % 2 = 0"))
    rest_of = ngram_model.score(documents.where("doc_id % 2 = 1"), half).agg(F.sum("score"), F.sum("base_score")).first()
    assert rest_of[0] > rest_of[1]


def test_pairs_of_a_frequent_word_fill_all_key_ranges():
    words = hash_tables.Lookup("", {0: 100_000}, 3, 0, np.zeros(4))
    rank = np.full(100_000, 7)
    rank[1::2] = np.random.default_rng(2).integers(0, 100_000, 50_000)
    keys = ngram_model.pair_keys(rank, np.array([0, len(rank)]), words)
    share = np.bincount((keys[1::2] >> np.uint64(61)).astype(np.int64), minlength=8) / 50_000
    assert 0.1 < share.min() and share.max() < 0.15
    earlier, later = ngram_model.pair_words(keys, ngram_model.pair_width(words))
    assert earlier.tolist() == [100_000, *rank[:-1].tolist()] and later.tolist() == rank.tolist()


#: Made-up personal data; none of it belongs to anyone.
PERSONAL = [
    ("write to ann.lee+x@mail.example.org, or bob@host", "email:9:35"),
    ("a@b.com_x@y.org", "email:0:7,email:7:15"),
    ("é 1.2.3.4.5.6.7.8 and 256.1.1.1 001.2.3.4", "ip:2:9,ip:10:17,ip:32:41"),
    ("pay 4111 1111 1111 1111 or 4111-1111-1111-1112", "card:4:23"),
    ("call +1 (555) 123-4567. or +12 3", "phone:5:22"),
    ("9" * 3000, ""),
    ("", ""),
    (None, ""),
]


def test_known_formats_and_masks(spark):
    df = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(PERSONAL)], "doc_id long, text string")
    found = personal_data.find_personal_data(df)
    got = {r.doc_id: r.spans for r in found.select("doc_id", personal_data.listed(F.col("base")).alias("spans")).collect()}
    assert got == {k: spans for k, (_, spans) in enumerate(PERSONAL)}
    masked = df.join(found.drop("text_key"), "doc_id").where("doc_id in (0, 1, 5)").orderBy("doc_id")
    out = [r[0] for r in masked.select(personal_data.masked(F.col("text"), F.col("base"))).collect()]
    assert out == ["write to <email>, or bob@host", "<email><email>", "9" * 3000]
    assert personal_data.find_personal_data(df.where("false")).collect() == []


def test_contexts_find_unseen_identifiers(spark):
    # Made-up numbers: the word "callback" introduces known formats and one that no format knows.
    rows = [(k, f"please use callback +1 (555) 010-{1000 + k} today") for k in range(9)]
    rows += [(50, "then use callback 555-0199x now"), (51, "we sold 555-0200x items"), (52, "then use callback tomorrow")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    more = {r.doc_id: [(s.start, s.stop) for s in r.more] for r in found.collect() if r.more}
    assert more == {50: [(18, 27)]}


def test_found_identifiers_vouch_for_further_words(spark):
    # Made-up numbers: "callback" introduces known formats, "passport" only what "callback" introduces too, and
    # "visa" only what "passport" does; "box" introduces too much else.
    rows = [f"callback +1 (555) 010-{1000 + k} today" for k in range(40)]
    rows += [f"callback AB{k} today" for k in range(4)] + [f"passport AB{k} today" for k in range(4)] + ["passport CD0 today"]
    rows += [f"visa {token} today" for token in ("AB1", "AB2", "AB3", "CD0", "EF9")]
    rows += [f"box {token} today" for token in ("AB1", "AB2", "AB3", "7a", "7b", "7c")]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    more = {rows[r.doc_id][s.start : s.stop] + " " + rows[r.doc_id].split()[0] for r in found.collect() for s in r.more}
    assert {m for m in more if "callback" not in m} == {
        *(f"AB{k} passport" for k in range(4)), "CD0 passport", *(f"{t} visa" for t in ("AB1", "AB2", "AB3", "CD0", "EF9")),
    }


@pytest.fixture(scope="module")
def benchmark_items(spark):
    # Made-up benchmark items, one NULL, one too short and one repeated.
    rng = random.Random(11)
    letters = "abcdefghij klmnop qrstu vwxyz"
    items = [(k, "".join(rng.choices(letters, k=n)).strip()) for k, n in enumerate((60, 150, 400))]
    return items, spark.createDataFrame([*items, items[0], (8, None), (9, "short"), (None, "x" * 90)], "item_id long, text string")


@pytest.mark.parametrize("benchmark_bytes", [1 << 20, 100])
def test_items_are_found_within_the_edit_budget(spark, documents, benchmark_items, benchmark_bytes):
    items, table = benchmark_items
    planted, want = [], set()
    for item, text in items:
        changed = {0: text, 3: "Z" + text[1:20] + text[21:50] + "##" + text[50:], 40: re.sub(r"(..).", r"\1#", text)}
        for edits, copy in changed.items():
            doc = 1000 * (item + 1) + edits
            planted.append((doc, f"made up before {copy.upper()}\nand after"))
            if edits < 40:
                want.add((doc, item))
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    got = find_items(rows, table, benchmark_bytes=benchmark_bytes).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert find_items(rows, table.where("false")).collect() == []
    assert find_items(rows.where("false"), table).collect() == []


def test_repetitive_texts_are_taken_in_stretches_without_loss(monkeypatch):
    # Made-up rows of dashes and repeated words, with copies of two items among them.
    rng = random.Random(3)
    items = [(1, "-" * 300), (2, " ".join(rng.choices("ab cd ef".split(), k=90))), (3, " ".join(f"w{rng.randrange(10**6)}" for _ in range(40)))]
    texts = ["-" * 3000, "ab cd " * 200 + items[1][1] + " ef" * 400, "x " * 500 + items[2][1][40:150] + " y" * 500, "nothing"]
    seek = decontamination.indexed(items)
    size = np.minimum(np.diff(seek.bounds), decontamination.PASSAGE_BYTES)
    data = decontamination.FOLDED[np.frombuffer("".join(texts).encode(), np.uint8)]
    offsets = np.r_[0, np.cumsum([len(t) for t in texts])]

    def found():
        best = {}
        for text, item, low, first, last in zip(*(c.tolist() for c in decontamination.candidates(data, offsets, seek, size, 0.08))):
            wanted = seek.data[seek.bounds[item] : seek.bounds[item + 1]]
            cost, _ = decontamination.best_alignment(data[offsets[text] : offsets[text + 1]], wanted, int(size[item]), first, last, low, 16)
            best[text, item] = min(cost, best.get((text, item), 99))
        return {pair: cost for pair, cost in best.items() if cost <= 8}

    whole = found()
    assert {(0, 0): 0, (1, 1): 0, (2, 2): 0}.items() <= whole.items()
    monkeypatch.setattr(decontamination, "PAIRS", 500)
    assert found() == whole


def test_any_passage_of_an_item_is_found(spark):
    # A made-up item; each document has 100 bytes of it from another place on, as they are or with eight letters changed.
    item = "".join(random.Random(12).choices("abcdefghij klmnop qrstu vwxyz", k=231)).join("xy")
    rows = []
    for start in range(134):
        copy = item[start : start + 100]
        changed = "".join("#" if k % 12 == 6 and k < 100 else c for k, c in enumerate(copy))
        rows += [(start, f"before {copy} after"), (1000 + start, f"before {changed} after"), (2000 + start, f"before {copy[:60]} after")]
    found = find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    got = {r.doc_id: r.edits for r in found.collect()}
    assert got == {k: 0 for k in range(134)} | {1000 + k: 8 for k in range(134)}
