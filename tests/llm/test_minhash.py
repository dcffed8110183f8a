"""Near-duplicates by shingle overlap against a comparison of all pairs of made-up texts."""

import random
import re

import numpy as np

from quayside.llm import minhash

COLUMNS = "doc_id long, text string, node string, bucket int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def expected(rows):
    """Each row's set size and the smallest id that links reach, by comparing all pairs."""
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    found = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[k][0] for k in range(len(rows)) if label[k] == label[i] and rows[k][0] is not None]
        component = (min(ids) if ids else None) if sets[i] else doc_id
        found.append((doc_id, len(sets[i]), component, doc_id == component))
    return sorted(found, key=str)


def check(spark, rows):
    table = spark.createDataFrame([(i, text, "clash", 1) for i, text in rows], COLUMNS)
    assert sorted(map(tuple, minhash.near_duplicates(table).collect()), key=str) == expected(rows)


def edited(rnd, words, share):
    return [rnd.choice("xyzuvw") + str(rnd.randrange(10**6)) if rnd.random() < share else w for w in words]


def test_groups_match_a_comparison_of_all_pairs(spark):
    rnd = random.Random(12)
    texts = []
    for size in (4, 9, 60, 300):
        for _ in range(4):
            base = [f"w{rnd.randrange(400)}" for _ in range(size)]
            texts += [" ".join(edited(rnd, base, share)) for share in (0, 0, 0.02, 0.05, 0.1, 0.2)]
    passage = [f"p{i}" for i in range(80)]
    texts += [" ".join(passage + [f"q{rnd.randrange(10**6)}" for _ in range(rnd.randrange(10, 60))]) for _ in range(40)]
    rnd.shuffle(texts)
    check(spark, list(enumerate(texts)))


def test_a_large_group_of_edited_copies(spark):
    rnd = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    check(spark, [(i, " ".join(edited(rnd, base, rnd.choice([0, 0.03, 0.06, 0.09, 0.15])))) for i in range(250)])


def test_odd_rows(spark):
    long = " ".join(f"w{i % 5000}v{i % 7}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (5, "one"), (6, "a b"), (7, "A\x0bB"), (8, "a b"), (9, "É x y"), (10, "é x y"),
            (None, "a b"), (None, "only here"), (None, None), (11, long), (12, long + " end"), (13, "a b a b a b")]
    check(spark, rows)
    check(spark, [])


def test_few_bins_agree_as_often_as_sets_overlap():
    """Densified bins of small sets must be unbiased, or near copies of short texts get lost."""
    rng, signer, agree = random.Random(1), minhash.Signatures(), []
    for _ in range(200):
        union = minhash.shingle_set(" ".join(str(rng.random()) for _ in range(11)))
        agree.append((signer.bins_of(union[:8]) == signer.bins_of(union[union != union[3]])).mean())
    # The sets share 7 of 10 shingles.
    assert abs(sum(agree) / len(agree) - 0.7) < 0.03


def test_sketches_never_differ_more_than_their_sets():
    rng = random.Random(6)
    for size in (1, 20, 300, 5000):
        words = [str(rng.random()) for _ in range(size)]
        one, other = (minhash.shingle_set(" ".join(edited(rng, words, share))) for share in (0, 0.1))
        apart = int(np.bitwise_count((minhash.parity_sketch(one) ^ minhash.parity_sketch(other)).view(np.uint64)).sum())
        assert apart <= len(np.setxor1d(one, other))
        assert size != 300 or apart > 0.7 * len(np.setxor1d(one, other))
