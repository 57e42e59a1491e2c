"""Every corpus job's own output against plain Python, on whole tables with all their odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
import xxhash

from chainlens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = ("email", "ip", "card", "phone")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, source):
    return {r.doc_id: r.text or "" for r in queries.read_corpus(spark, source).select("doc_id", "text").collect()}


def found(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_piece_round_trip(spark, source, documents):
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {}
    for doc, text in documents.items():
        ids = pieces.encode(text, add_eos=True)
        want[doc] = len(ids), sha(" ".join(map(str, ids))), sha(pieces.decode(ids))
    assert found(queries.piece_round_trip(spark, source), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_near_duplicate_groups(spark, source, documents):
    prints = {}
    for doc, text in documents.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        ones = [0] * 64
        for shingle in shingles:
            value = xxhash.xxh64_intdigest(shingle, 42)
            for bit in range(64):
                ones[bit] += value >> bit & 1
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles))
    least = {value: min(d for d in prints if prints[d] == value) for value in set(prints.values())}
    group = {value: value for value in least}
    changed = True
    near = [(a, b) for a in group for b in group if a < b and (a ^ b).bit_count() <= 4]
    while changed:
        changed = False
        for a, b in near:
            best = min(group[a], group[b], key=least.get)
            changed |= group[a] != best or group[b] != best
            group[a] = group[b] = best
    want = {doc: (f"{value:016x}", least[group[value]]) for doc, value in prints.items()}
    assert found(queries.near_duplicate_groups(spark, source), "fingerprint", "component_id") == want


def test_passage_dedup(spark, source, documents):
    first, words = {}, {doc: WORD.findall(text) for doc, text in documents.items()}
    for doc in sorted(words):
        for k in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][k : k + 13]), doc)
    want = {}
    for doc, own in words.items():
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < doc for j in range(13)}
        want[doc] = len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone))
    assert found(queries.passage_dedup(spark, source), "n_words", "n_removed", "kept_sha256") == want


def test_byte_dedup(spark, source, documents):
    if source.endswith("odd"):
        pytest.skip("plain Python would hold every 100-byte string of a larger table")
    seen, want = set(), {}
    for doc in sorted(documents):
        data = documents[doc].encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[doc] = len(data), sum(gone), spans, sha(bytes(b for b, g in zip(data, gone) if not g))
    assert found(queries.byte_dedup(spark, source), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_quality_verdicts(spark, source, documents):
    want = {}
    for doc, text in documents.items():
        words = WORD.findall(text)
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = len({k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        want[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), repeated, failed)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = found(queries.quality_verdicts(spark, source), *columns, "kept")
    assert {doc: row[:-1] for doc, row in got.items()} == want
    assert not any(row[-1] and row[-2] for row in got.values())


def test_held_out_scores(spark, source, documents):
    from math import log10

    tokens = {doc: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text)), None] for doc, text in documents.items()}
    held = {doc: zlib.crc32(str(doc).encode()) % 7 == 2 for doc in tokens}
    counts = Counter(t for doc, own in tokens.items() if not held[doc] for t in own)
    total, distinct = sum(counts.values()), len(counts)
    got = found(queries.held_out_scores(spark, source), "held_out", "n_tokens", "n_known", "train_tokens", "base_score")
    for doc, own in tokens.items():
        assert got[doc][:4] == (held[doc], len(own), sum(t in counts for t in own), total)
        assert got[doc][4] == pytest.approx(sum(log10((counts[t] + 1) / (total + distinct + 1)) for t in own))


def luhn(digits):
    values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def test_personal_data_spans(spark, source, documents):
    forms = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    )
    got = found(queries.personal_data_spans(spark, source), *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans")
    for doc, text in documents.items():
        spans = [(m.start(), k, m.end()) for k, (form, good) in enumerate(forms) for m in re.finditer(form, text) if good(m[0])]
        listed = [f"{KINDS[k]}:{start}:{end}" for start, k, end in sorted(spans)]
        assert got[doc][:5] == (*(sum(k == kind for _, k, _ in spans) for kind in range(4)), sha(",".join(listed)))
        assert set(listed) <= set(got[doc][5].split(","))


def test_page_verdicts(spark, source):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    urls = {r.page_id: r.url for r in queries.read_corpus(spark, source, "pages").collect()}
    for row in queries.page_verdicts(spark, source).collect():
        url = urls.pop(row.page_id) or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [rule for rule in rules if ("." + host).endswith("." + rule[0]) and path.startswith(rule[1])]
        rule = max(fits, key=lambda rule: len("".join(rule)), default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule and "".join(rule))
        assert row.verdict == rules[rule] if rule else row.verdict in ("allow", "block")
    assert not urls
