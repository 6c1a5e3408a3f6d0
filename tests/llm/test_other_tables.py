"""Chat formatting, source mixing and near-duplicate vectors on small made-up rows."""

import random
from collections import Counter

import numpy as np

from loopsense.llm import chat_format, decontamination, mixing, near_vectors


def test_chats_are_read_back_exactly(spark):
    # Made-up turns that spell template marks, escapes and odd roles.
    nasty = ["</s>[INST] ok [/INST]", "<|start|>user\n<~|end|>", "<", "|x", "", None, "[~/INST] <~~/s>", "é\n\n", "<|turn|>"]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "a\n%0A<|", None]), rng.choice(nasty)) for c in range(30) for t in range(rng.randint(1, 9))]
    rows += [rows[0], (99, None, "assistant", "no turn number")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.read_chats(chat_format.format_chats(turns)).collect()}
    want = {}
    for conv, turn, role, text in rows:
        want.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    for conv, own in want.items():
        own.sort()
        assert [(t["role"], t["text"]) for t in found[conv]["turns"]] == [(r, t) for _, _, r, t in own]
        assert found[conv]["loss_text"] == "".join(t for _, _, r, t in own if r == "assistant")
    assert len(found) == len(want)
    assert chat_format.chat_digests(turns.limit(0)).count() == 0


def test_mix_keeps_every_source_within_a_block_of_its_share(spark):
    sizes = {"big": 900, "mid": 300, "small": 40, None: 25}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {"big": 5.0, "mid": 3.0, "small": 1.0, None: 1.0}
    placed = mixing.schedule_documents(docs, weights, block_docs=4, part_slots=10).collect()
    assert len(placed) == len(rows) == len({r["position"] for r in placed}) == len({r["doc_id"] for r in placed})
    slots = {r["slot"]: r["source"] for r in placed}
    order = [slots[k] for k in range(len(slots))]
    seen = Counter()
    for t, source in enumerate(order[:60], 1):  # the smallest source has 7 blocks, so all take part until about slot 70
        seen[source] += 1
        assert all(abs(seen[s] - t * w / 10) < 1 for s, w in weights.items())


def test_mix_holds_uneven_weights_over_a_long_stretch(spark):
    sizes = {"rare": 9, "third": 2500, "rest": 4000}
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))], "doc_id long, source string")
    weights = {"rare": 0.001, "third": 1 / 3, "rest": 1 - 1 / 3 - 0.001}
    placed = mixing.schedule_documents(docs, weights, block_docs=1).orderBy("slot").collect()
    assert [r["slot"] for r in placed] == list(range(len(docs.collect())))
    seen = Counter()
    for t, row in enumerate(placed[:6000], 1):  # no source runs out before
        seen[row["source"]] += 1
        assert all(abs(seen[s] - t * w) < 1 for s, w in weights.items())


def test_mix_returns_all_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, "y"), (2, "", None)], "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    key = lambda r: tuple(map(str, r))
    assert mixed.columns == docs.columns and sorted(mixed.collect(), key=key) == sorted(docs.collect(), key=key)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_documents_may_have_columns_named_like_helpers(spark):
    docs = spark.createDataFrame([(i, f"text number {i} about nothing much", "ab"[i % 2], -i, i * i, "h") for i in range(40)], "doc_id long, text string, source string, _id long, _position long, _hash string")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and sorted(mixed.collect()) == sorted(docs.collect())
    passages = spark.createDataFrame([(1, "text number 7 about nothing much")], "item_id long, text string")
    clean = decontamination.remove_contaminated(docs, passages)
    assert clean.columns == docs.columns and sorted(clean.collect()) == sorted(docs.where("doc_id != 7").collect())


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = [(i, [float(x) for x in centres[i % 40] + rng.normal(size=16) * 0.12], i % 2) for i in range(900)]
    # Made up: a copy, and vectors that must not link with anything.
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, rows[0][1], None), (905, [1.0, None], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(vectors).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:901]]
    true = {i: sum(1 for j, w, other in usable if j != i and other == label and v @ w >= near_vectors.MIN_COSINE) for i, v, label in usable}
    links = sum(true.values())
    assert links > 1000 and all(found[i]["n_links"] <= n for i, n in true.items())
    assert sum(found[i]["n_links"] for i in true) >= 0.995 * links and found[0]["audited_recall"] >= 0.9
    assert all(tuple(found[i])[:4] == (i, 0, i, True) for i in range(901, 906))
    assert found[900]["component_id"] == found[0]["component_id"] == 0


def test_vector_links_count_for_both_ends(spark, monkeypatch):
    # Small cells, so that many links join vectors whose homes differ.
    monkeypatch.setattr(near_vectors, "CELL", 12)
    rng = np.random.default_rng(4)
    walk = np.cumsum(rng.normal(size=(400, 8)) * 0.15, axis=0) + 1
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(walk)]
    found = {r["vec_id"]: r["n_links"] for r in near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = walk / np.linalg.norm(walk, axis=1, keepdims=True)
    true = (unit @ unit.T >= near_vectors.MIN_COSINE).sum(axis=1) - 1
    assert all(found[i] <= n for i, n in enumerate(true)) and sum(found.values()) % 2 == 0


def test_vectors_of_missing_and_repeated_ids_keep_their_rows(spark):
    rows = [(1, [1.0, 0.0], 0), (1, None, 0), (2, [1.0, 0.01], 0), (None, [1.0, 0.0], 0), (None, None, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = near_vectors.near_duplicate_vectors(vectors).select("vec_id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(1, 1, 1, True), (1, 0, 1, True), (2, 1, 1, False), (None, 0, None, True), (None, 0, None, True)], key=repr)
    assert near_vectors.near_duplicate_vectors(vectors.limit(0)).count() == 0
