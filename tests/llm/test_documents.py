"""Operators over document texts against brute-force versions, on small rows made up for the tests."""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from quayside.llm import decontaminate, packing, quality, simhash, token_counts, toxicity

WORDS = ["alpha", "beta", "Gamma", "delta's", "epsilon,", "zeta.\n", "eta", "  ", "theta", "İ", "\t", "é", "<|endoftext|>", "12"]
SCHEMA = "doc_id long, text string, tokens string, score double"


def documents(spark, texts):
    """Texts with two more columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(texts)], SCHEMA)


def odd_texts(seed=1, n=40):
    rnd = random.Random(seed)
    made = [" ".join(rnd.choice(WORDS) for _ in range(rnd.randrange(60))) for _ in range(n)]
    return [None, "", " \n ", "one", made[0], made[0], "long " * 30_000, *made]


def test_token_counts_equal_the_library(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    texts = odd_texts()
    docs = documents(spark, texts)
    tokenizer = Tokenizer.from_file(path)
    want = sorted((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
    for common in (5, 1000):  # with and without pre-tokens left to the join
        got = token_counts.count_tokens(docs.union(docs), path, common=common)
        assert sorted(map(tuple, got.collect())) == sorted(want + want)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_packing_places_every_piece_without_gaps(spark, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = odd_texts()
    pieces = packing.tokenized_pieces(documents(spark, texts), path, 64)
    packed = packing.pack_pieces(pieces, 64).toPandas().sort_values(["sequence_id", "offset"])
    assert ((packed.groupby("sequence_id").length.cumsum() - packed.length) == packed.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 64
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 64) * 1.02 + 1
    tokenizer = Tokenizer.from_file(path)
    for doc_id, parts in packed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(parts.token_ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
    whole = packing.assembled_sequences(packing.pack_pieces(pieces, 64)).toPandas()
    assert (whole.token_ids.map(len) == whole.length * 4).all() and whole.length.sum() == packed.length.sum()
    assert packing.pack_pieces(pieces.limit(0), 64).count() == 0


def test_plan_fills_sequences_for_any_histogram():
    rnd = random.Random(2)
    for _ in range(20):
        lengths = {rnd.randrange(1, 101): rnd.choice([1, 3, 5000]) for _ in range(rnd.randrange(1, 30))}
        placed = dict.fromkeys(lengths, 0)
        for length, first, last, each, _, offset in packing.plan_sequences(lengths, 100):
            assert first == placed[length] and (last - first + 1) % each == 0 and offset + each * length <= 100
            placed[length] = last + 1
        assert placed == lengths


def sequences_in(plan):
    return max((sequence + (last - first + 1) // each for _, first, last, each, sequence, _ in plan), default=0)


def fewest_sequences(pieces, capacity):
    """The optimum by trying every place for every piece."""
    best = len(pieces)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(pieces):
            best = len(rooms)
            return
        for i in range(len(rooms)):
            if rooms[i] >= pieces[at] and rooms[i] not in rooms[:i]:
                place(at + 1, [*rooms[:i], rooms[i] - pieces[at], *rooms[i + 1:]])
        place(at + 1, [*rooms, capacity - pieces[at]])

    place(0, [])
    return best


def test_small_plans_are_close_to_the_optimum():
    rnd, planned, fewest = random.Random(5), 0, 0
    for _ in range(150):
        pieces = sorted((rnd.randrange(1, 40) for _ in range(rnd.randrange(1, 11))), reverse=True)
        own, least = sequences_in(packing.plan_sequences(dict(Counter(pieces)), 40)), fewest_sequences(pieces, 40)
        assert least <= own <= least + 1
        planned, fewest = planned + own, fewest + least
    assert planned <= 1.01 * fewest


def test_configurations_cover_a_large_histogram():
    rnd = random.Random(6)
    sizes = np.array(sorted(rnd.sample(range(1, 257), 150)))
    counts = np.array([int(2_000_000 / (size + 5)) for size in sizes])
    program = packing.fractional_plan(sizes, counts, 256)
    assert np.allclose(sum(taken * times for taken, times in program), counts)
    filled = -(-int(sizes @ counts) // 256)
    assert sum(times for _, times in program) <= 1.002 * filled
    assert sequences_in(packing.plan_sequences(dict(zip(sizes.tolist(), counts.tolist())), 256)) <= 1.001 * filled


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_fingerprints_and_groups(spark):
    texts = odd_texts()
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in rows}
    assert prints == {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = {r.doc_id: r.component_id for r in rows}
    assert group[0] == group[1] == group[2] == 0 and group[5] == group[4]
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_near_pairs_equal_all_pairs_whatever_the_leaf_size(spark):
    rnd = random.Random(4)
    values = [rnd.getrandbits(64) for _ in range(300)]
    values += [v ^ (1 << rnd.randrange(64)) ^ (rnd.randrange(2) << rnd.randrange(64)) for v in values for _ in range(2)]
    values = sorted({simhash.signed(v) for v in values})
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) % 2**64).bit_count() <= 2}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for leaf_rows in (60, 100_000):
        assert {tuple(r) for r in simhash.near_pairs(prints, 2, leaf_rows).collect()} == want


def test_pairs_are_found_where_many_fingerprints_agree_on_a_part(spark):
    rnd = random.Random(8)
    values = [rnd.getrandbits(42) << 22 | 5 for _ in range(150)]
    values = sorted({simhash.signed(v ^ (1 << rnd.randrange(64)) if n else v) for v in values for n in range(3)})
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) % 2**64).bit_count() <= 2}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    assert {tuple(r) for r in simhash.near_pairs(prints, 2, 60).collect()} == want


def test_rows_per_fingerprint_do_not_grow_with_their_number(spark):
    rnd = random.Random(8)
    prints = spark.createDataFrame([(simhash.signed(rnd.getrandbits(64)),) for _ in range(20_000)], "fingerprint long")
    leaves, stuck = simhash.part_leaves(prints, 2, 20)
    assert sum(leaf.count() for leaf in leaves) + stuck.count() == 60_000
    assert stuck.count() == 0


def test_edited_benchmark_passages_are_found_and_other_texts_left(spark):
    rnd = random.Random(5)
    letters = "abcdefghij klmno pqrst"
    passages = ["".join(rnd.choice(letters) for _ in range(n)).strip() for n in (60, 200, 400)]

    def edited(text, edits):
        text = list(text)
        for at in rnd.sample(range(1, len(text) - 1), edits):
            text[at] = rnd.choice(["", "X", text[at] + "Y"])
        return "".join(text)

    texts = [None, "", "short", passages[0], "Before. " + passages[1].upper().replace(" ", "\n") + " After.",
             "word " * 500 + edited(passages[2], 15), edited(passages[2], 80), passages[1][:100], "x " * 50_000]
    benchmark = spark.createDataFrame([*enumerate(passages), (7, None), (8, ""), (9, "tiny")], "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 0), (4, 1), (5, 2)}
    spans = {r.doc_id: (r.start, r.end, r.edits) for r in found}
    assert spans[3] == (0, len(passages[0]), 0) and spans[4] == (8, 8 + len(passages[1]), 0)
    assert abs(spans[5][0] - 2500) <= 3 and 0 < spans[5][2] <= 15
    assert decontaminate.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def fewest_edits(passage, text):
    """Fewest edits from ``passage`` to any part of ``text``."""
    above = [0] * (len(text) + 1)
    for i, character in enumerate(passage, 1):
        row = [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (character != other), above[j] + 1, row[-1] + 1))
        above = row
    return min(above)


def test_passages_match_a_plain_edit_distance_search():
    rnd = random.Random(11)
    passages = ["".join(rnd.choice("ab ") for _ in range(n)).strip("ab ") or "ab" * (n // 2) for n in (30, 60)]
    passages += ["".join(rnd.choice("abcdefgh") for _ in range(n)) for n in (14, 25, 45, 70, 100)] + ["-" * 80, "=-" * 40]
    texts = ["-" * 300, "- " * 100, "=-" * 100 + "-" * 78, ""]
    for passage in passages:
        for edits in range(7):
            copy = list(passage)
            for at in rnd.sample(range(len(copy)), min(edits, len(copy))):
                copy[at] = rnd.choice(["", "x", copy[at] + "y"])
            texts.append("".join(rnd.choice("abcdefgh-") for _ in range(rnd.randrange(40))) + "".join(copy) + "tail")
    index = decontaminate.Passages(list(range(len(passages))), passages)
    found = {(t, i) for t, i, *_ in index.matches(texts)}
    want = {(t, i) for t, text in enumerate(texts) for i, passage in enumerate(passages) if fewest_edits(passage, text) <= index.budget[i]}
    assert found == want


def test_runs_of_one_character_need_little_memory(spark):
    tracemalloc.start()
    index = decontaminate.Passages(["line"], ["-" * 1000])
    copies = list(index.matches(["-" * 60_000]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(copies) > 25 and most < 2e8
    none = spark.createDataFrame([], SCHEMA)
    assert decontaminate.contaminated(none, spark.createDataFrame([("line", "-" * 100)], "item_id string, text string")).count() == 0


def test_every_copy_of_a_passage_in_a_document_is_found():
    rnd = random.Random(9)
    passage = "".join(rnd.choices("abcdefghijklmnopqrst", k=200))
    edited = passage[:90] + "X" + passage[91:]
    text = f"{passage}{passage} between {edited} and {passage} end"
    found = decontaminate.Passages([5], [passage]).matches([text, "x", passage])
    want = [(0, 0, 0, 200, 0), (0, 0, 200, 400, 0), (0, 0, 409, 609, 1), (0, 0, 614, 814, 0), (2, 0, 0, 200, 0)]
    assert sorted(found) == want
    repeated = decontaminate.Passages([5], ["ab" * 50]).matches(["ab" * 5000])
    assert [start for _, _, start, _, _ in repeated][-1] >= 9800


def labelled(spark, texts, column, flags):
    labels = [(i, int(flag)) for i, flag in enumerate(flags)] + [(None, 1), (3, None)]
    return documents(spark, [*texts, None, ""]), spark.createDataFrame(labels, f"doc_id long, {column} int")


def ranked_right(scores, flags):
    """The share of (true, false) pairs that the scores put in the right order."""
    good = [scores[i] for i, flag in enumerate(flags) if flag]
    bad = [scores[i] for i, flag in enumerate(flags) if not flag]
    return np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])


@pytest.mark.parametrize("scorer, column", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_classifiers_learn_what_labels_mark(spark, scorer, column):
    """Made-up words stand for insults and for well-formed text."""
    rnd = random.Random(6)
    flags = [rnd.random() < 0.3 for _ in range(400)]
    plain = [f"{a}{b}" for a in ("ta", "re", "mo", "li") for b in ("na", "sto", "ver", "dic", "pul")]
    texts = [" ".join(rnd.choices(plain, k=40) + rnd.choices(["grobble", "snarkle", "vextor"], k=3 * flag)) for flag in flags]
    docs, labels = labelled(spark, texts, column, flags)
    scores = {r.doc_id: r.score for r in scorer(docs, labels, folds=5, fold=0).collect()}
    assert len(scores) == len(texts) + 2 and all(0 <= s <= 1 for s in scores.values())
    assert ranked_right(scores, flags) > 0.95
    assert scorer(docs, labels.limit(0), folds=5, fold=0).count() == len(texts) + 2
    assert scorer(docs.limit(0), labels, folds=5, fold=0).count() == 0


def test_a_toxic_text_copied_often_hides_no_other_insult(spark):
    """Made-up words stand for insults and for the ordinary words of the copied text."""
    rnd = random.Random(7)
    flags = [rnd.random() < 0.2 for _ in range(400)]
    plain = ["".join(rnd.choices("abcdefgh", k=4)) for _ in range(50)]
    texts = [" ".join(rnd.choices(plain, k=40) + rnd.choices(["snarkle", "vextor"], k=2 * flag)) for flag in flags]
    copied = " ".join("".join(rnd.choices("ijklmnopqrst", k=5)) for _ in range(900))
    docs, labels = labelled(spark, texts + [copied] * 200, "toxic", flags + [True] * 200)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels, folds=5, fold=0).collect()}
    assert ranked_right(scores, flags) > 0.95


def test_words_found_equally_often_in_other_texts_are_both_voters(spark):
    """Made-up words stand for insults; two begin alike and occur in 20 texts each."""
    texts = [(f"{word} filler{i}", 1.0) for word in ("snarkle", "snabber") for i in range(20)] + [(f"plain {i}", 0.0) for i in range(200)]
    voters = toxicity.find_voters(spark.createDataFrame(texts, "text string, label double"))
    assert {"snar*", "snab*"} <= {voter[:4] + "*" for voter in voters}
