"""Lined-up tokens against both tokenizers' own output on whole texts."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from chainlens.llm import perfect_hashing, token_alignment


def library_result(texts):
    """What align_tokens returns, from the tokenizers themselves and plain counting."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = token_alignment.byte_level_alphabet()

    def spelled(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    grouped = []
    for text in texts:
        marked, groups = (" " + text).encode() if text else b"", []
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sides = [[(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in a], [(i, spelled(i)) for i in b]]
        if all(b"".join(t for _, t in side) == marked for side in sides):
            ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in sides]
            places = [iter(side) for side in sides]
            at = [0, 0]
            for cut in sorted(ends[0] & ends[1]):
                group = ([], [])
                for side in (0, 1):
                    while at[side] < cut:
                        i, token = next(places[side])
                        at[side] += len(token)
                        group[side].append(i)
                groups.append(group)
        grouped.append(groups)
    counts = Counter(pair for groups in grouped for pair in {(a, b) for left, right in groups for a in left for b in right})
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for groups in grouped:
        links = [(a, b) for left, right in groups for a in left for b in right]
        yield (
            sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups), len(groups), len(links),
            sum(counts[pair] == best[pair[0]] for pair in links), sum(counts[pair] for pair in links),
            ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups),
        )


def align(df):
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(df, *[os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")])


def test_groups_and_counts_equal_the_libraries(spark, texts, documents, monkeypatch):
    monkeypatch.setattr(perfect_hashing, "FAN_IN", 1)  # so that the sums form a tree here too
    # Made-up texts with unusual blanks, markers, special tokens' names and characters that split into bytes.
    odd = ["  a  b \n\n c \t", "a▁b", "<|endoftext|> x</s>", "x y 　z a  b", "it's 1234 o'clock...  ", "的 字 字  ", "👍👍 é", " ", "\n", "\x00 a", "a \x7f b", "don 't  ' s"]
    rows = [*texts, *enumerate(odd, 900)]
    df = documents.select("doc_id", "text", "key").union(
        spark.createDataFrame([(k, t, "") for k, t in enumerate(odd, 900)], "doc_id long, text string, key string")
    )
    want = Counter((doc, *row) for (doc, _), row in zip(rows, library_result([text for _, text in rows])))
    assert Counter(tuple(r) for r in align(df).collect()) == want


def test_empty_table_has_no_rows(documents):
    assert align(documents.where("false")).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_numbers_keys_without_gaps(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64))
    numbers = perfect_hashing.PerfectHash.of(keys).numbers(keys)
    assert sorted(numbers.tolist()) == list(range(len(keys)))
