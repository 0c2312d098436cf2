"""Corpus operators against brute force on small rows, odd ones included.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from surgelens.llm import byte_bpe, disclosure, license_scan, likelihood, maxscore, packing, quality, repeats, shard_bwt, similar_sets, token_lengths
from surgelens.llm.token_ids import encoder, ranks_path


def prose(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices([f"w{i}" for i in range(400)], k=words)


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = prose(1, 300), " ".join(prose(2, 150))
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (40, 150, 260)]
    texts = [" ".join(base), *near, " ".join(base), "", None, "one two", "ONE two", "é" * 900, passage + " tail", "head " + passage, "ab" * 900]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(4, texts[4], "repeated row"), (None, " ".join(prose(5, 50)), "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)


def test_similar_groups(docs):
    rows = docs.collect()
    sets = []
    for row in rows:
        words = (row.text or "").lower().split()
        sets.append(set(zip(*(words[i:] for i in range(5)))) or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    found = similar_sets.similar_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == Counter((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group))


def check_remove_repeats(docs, length):
    rows = docs.collect()
    times = Counter(d[i : i + length] for r in rows for d in [(r.text or "").encode()] for i in range(len(d) - length + 1))
    expected = Counter()
    for row in rows:
        data = (row.text or "").encode()
        gone = {j for i in range(len(data) - length + 1) if times[data[i : i + length]] > 1 for j in range(i, i + length)}
        expected[row.doc_id, bytes(b for i, b in enumerate(data) if i not in gone)] += 1
    assert Counter((r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(docs, length=length).collect()) == expected


@pytest.mark.parametrize("length", [repeats.LENGTH, 200])
def test_remove_repeats(docs, length):
    check_remove_repeats(docs, length)


def test_a_common_line_with_other_text_around_is_dealt_out(spark, monkeypatch):
    line = " ".join(prose(3, 120))[:398]
    rows = [(i, " ".join([*prose(200 + i, 120), line]) + " ".join(prose(400 + i, 120))) for i in range(120)]
    compare = repeats._compare

    def checked(length):
        def run(group):
            assert group["piece"].str.len().sum() < 40_000
            return compare(length)(group)

        return run

    monkeypatch.setattr(repeats, "GROUP_BYTES", 10_000)
    monkeypatch.setattr(repeats, "_compare", checked)
    check_remove_repeats(spark.createDataFrame([*rows, rows[0], (None, rows[1][1])], "doc_id long, text string"), repeats.LENGTH)


def test_merged_transforms_find_repeated_strings():
    rng = random.Random(3)
    for _ in range(60):
        step = rng.choice([1, 2, 3])
        length = step * rng.randint(1, 5)
        pieces = [bytes(rng.choices(b"ab", k=rng.randint(length, length + 30))) for _ in range(rng.randint(1, 8))]
        starts = np.array([rng.randint(1, len(p) - length + 1) for p in pieces])
        times = Counter(p[i : i + length] for p, n in zip(pieces, starts) for i in range(n))
        found = shard_bwt.repeated_starts(pieces, starts, length, step, shard_bytes=rng.choice([20, 1000]))
        assert [f.tolist() for f in found] == [[times[p[i : i + length]] > 1 for i in range(n)] for p, n in zip(pieces, starts)]


def test_byte_bpe_equals_the_public_tokenizer_and_decodes(docs):
    ranks = ranks_path()
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        assert list(row.ids) == encoder(ranks).encode_ordinary(bytes(row.decoded).decode())
    pieces = byte_bpe.pieces_of(ranks)
    for text in ("a" * 3000, " \n\n  x", "日本😀", "<|endoftext|>"):
        assert byte_bpe.encode_text(text, pieces).tolist() == encoder(ranks).encode_ordinary(text)


def test_packing_keeps_every_token_once(docs):
    packed = packing.pack(packing.token_pieces(docs, ranks_path(), capacity=64), capacity=64).toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= 64
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
    lengths = token_lengths.token_lengths(docs, ranks_path()).toPandas().n_tokens
    assert packed.length.sum() == (lengths + 1).sum()


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 5000, 9000, 9000, 12]
    for row in token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect():
        assert row.truncated_total == sum(min(n, row.n_tokens) for n in lengths)
        assert row.tokens_at_least == sum(n for n in lengths if n >= row.n_tokens)
        assert row.share_within == pytest.approx(sum(n <= row.n_tokens for n in lengths) / len(lengths))


def test_best_matches_with_ties_and_unusable_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.randint(-3, 3) / 8 for _ in range(6)]) for i in range(400)] + [(900, None), (901, [float("nan")] * 6), (None, [0.1] * 6)]
    vectors = maxscore.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    held = {r.vec_id: np.array(r.terms) for r in vectors.collect()}
    assert len(held) == 400
    found = maxscore.best_matches(vectors.where("vec_id % 50 = 0"), vectors, k=7).orderBy("query_id", "rank").collect()
    expected = [(q, *x) for q in range(0, 400, 50) for x in sorted((-int(held[q] @ v), i) for i, v in held.items() if i != q)[:7]]
    assert [(r.query_id, -r.score, r.vec_id) for r in found] == expected


def test_license_notices(spark):
    rows = [(1, "x released UNDER the MIT license. y"), (2, "Released under the"), (3, None), (4, "a b. Licensed under CC BY-NC 4.0.")]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == {(1, "MIT", 1), (4, "CC-BY-NC-4.0", 2)}


def test_license_notices_equal_plain_containment(spark):
    pick, texts = random.Random(4), []
    for notice in license_scan.NOTICES.values():
        words = notice.split()
        changed = [*words[: len(words) // 2], "changed", *words[len(words) // 2 + 1 :]]
        texts += [" ".join([*prose(len(texts), pick.randint(0, 9)), *kept, *prose(len(texts) + 1, 9)]) for kept in (words, words[1:], words[:-1], changed)]
    texts += [texts[0] + texts[90], "This work is licensed under the GNU General Public License, version 1", "Licensed under the Apache License, Version 1.1"]
    rows = [(i or None, t) for i, t in enumerate(texts)]
    expected = set()
    shingles = lambda text: [tuple(w[i : i + 5]) for w in [re.findall("[a-z0-9]+", text.lower())] for i in range(len(w) - 4)]
    for doc_id, text in rows:
        held = set(shingles(text))
        for name, notice in license_scan.NOTICES.items():
            wanted = set(shingles(notice))
            if len(wanted & held) >= 0.8 * len(wanted) and all(s in held for s in wanted if re.match("v?[0-9]", s[-1])):
                expected.add((doc_id, name, len(wanted & held) / len(wanted)))
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {(r.doc_id, r.license, r.contained) for r in found} == expected and len(found) == len(expected)
    assert {name for i, name, _ in expected if i is None} and not {name for i, name, _ in expected if i and i > len(rows) - 3}


def test_terms_that_reveal_a_value_are_hidden(spark):
    rows = [(i, " ".join([*prose(10 + i, 30), "Zorblat", "zo@example.com", *prose(50 + i, 30)])) for i in range(6)]
    rows += [(100 + i, " ".join(prose(100 + i, 400))) for i in range(40)] + [(200, None), (201, "call +1 (017) 555-7713 now")]
    found = {r.doc_id: r.sanitised for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("<term> <email>" in found[i] for i in range(6))
    assert found[100] == rows[6][1] and found[200] is None and found[201] == "call <phone> now"


def test_terms_count_over_whole_texts_and_copies_are_no_evidence(spark):
    # Names and addresses are made up for the test.
    apart = [(i, " ".join(["Zorblat", *prose(10 + i, 60), "zo@example.com", *prose(50 + i, 60), "Zorblat"])) for i in range(6)]
    copied = [(20 + i, " ".join(["Quimbly", *prose(7, 60), "qu@example.com"])) for i in range(9)]
    others = [(100 + i, " ".join(prose(100 + i, 400))) for i in range(60)] + [(300, "Zorblat alone")]
    docs = spark.createDataFrame([*apart, *copied, *others], "doc_id long, text string")
    found = {r.doc_id: r.sanitised for r in disclosure.sanitise(docs, 0.8).collect()}
    for i, text in apart:
        assert found[i] == text.replace("Zorblat", "<term>").replace("zo@example.com", "<email>")
    assert all(found[i] == text.replace("qu@example.com", "<email>") for i, text in copied)
    assert all(found[i] == text for i, text in others)


def test_personal_spans_equal_plain_patterns():
    pick = random.Random(8)
    parts = ["a.b@c.de", "@", "x@y", "x@y.z.w", "1.2.3.4", "256.1.1.1", "010.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-567", "+1", "+1 2", " ", ".", "-", "é", "7", "word"]
    digits = lambda text: [int(c) for c in text if c.isdigit()]
    valid = [
        lambda t: True,
        lambda t: all(int(p) <= 255 for p in t.split(".")),
        lambda t: 13 <= len(digits(t)) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits(t)))) % 10 == 0,
        lambda t: 9 <= len(digits(t)) <= 15,
    ]
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 9)))
        plain = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid[k](m[0])]
        assert disclosure.personal_spans(text) == plain, text


def test_quality_rejects_unusual_documents(spark):
    good = [(i, " ".join(prose(i, 80))) for i in range(300)]
    bad = [(1000 + i, " ".join(w + "%%% |" for w in prose(i, 80))) for i in range(30)]
    docs = spark.createDataFrame([*good, *bad, (5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.judge(docs, labels).where("kept").collect()}
    assert len(kept & {i for i, _ in good}) >= 295 and not kept & {i for i, _ in [*bad, (5000, None)]}


def test_model_beats_word_shares_on_unseen_text(spark):
    order = [f"w{i}" for i in range(30)]  # each word tells the next
    rows = [(i, " ".join(order[i % 30 :] + order[: i % 30])) for i in range(300)] + [(300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = likelihood.score_documents(docs, docs.doc_id % 7 == 2).where("held_out").toPandas()
    assert scores.score.sum() > 0.7 * scores.base_score.sum()


@pytest.mark.parametrize("tokens", [6_200, 24_000_000])
def test_model_reads_every_training_text_once(spark, monkeypatch, tokens):
    class Counting(likelihood.GatedModel):
        def train(self, ids):
            self.weights[0] += len(ids)

    monkeypatch.setattr(likelihood, "GatedModel", Counting)
    monkeypatch.setattr(likelihood, "TRAINER_TOKENS", 1 << 40)
    texts = spark.createDataFrame([(i, " ".join(prose(i, 30))) for i in range(200)], "doc_id long, text string")
    vocabulary, share = likelihood.Vocabulary(np.array([likelihood.END_HASH]), np.array([200])), np.ones(2)
    read = likelihood.train(texts, vocabulary, share, tokens).weights[0] - Counting(share).weights[0]
    assert read == pytest.approx(200 * 31, abs=1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for result in (similar_sets.similar_groups(none), repeats.remove_repeats(none), disclosure.sanitise(none), license_scan.license_notices(none)):
        assert result.count() == 0
    assert packing.pack(packing.token_pieces(none, ranks_path())).count() == 0
    assert likelihood.score_documents(none, none.doc_id > 0).count() == 0
    assert quality.judge(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_quality_threshold_comes_from_all_labelled_documents(spark):
    # Made-up texts, the more unusual the larger their id.
    texts = [(i, " ".join(f"w{i * k % 97}" for k in range(1, 60)) + " #A" * (i % 40)) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i, _ in texts], "doc_id long, quality int")
    forest, threshold = quality.fit(docs, labels, fit_rows=20)
    counts = np.array([quality.rule_counts(text) for _, text in texts])
    scores = forest.score(quality.features(counts[~quality.base_failed(counts)]))
    assert threshold == np.quantile(scores, 1 - quality.GOOD_LOST, method="higher")
