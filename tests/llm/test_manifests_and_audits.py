"""Exact duplicates, the Merkle manifest and the filter audit against plain-Python readings of their rules."""

import hashlib
import re
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loopsense.llm import exact_duplicates, filter_audit, merkle_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_chunks_depend_on_the_content_alone():
    rng = np.random.default_rng(1)
    text = "".join(chr(c) for c in rng.integers(97, 123, 300_000))
    texts = ["", "short", text, text[:150_000] + "!" + text[150_000:], "a" * 200_000, None]
    found = [(t, [t[a:b] for a, b in chunks]) for t, chunks in exact_duplicates._chunked(pa.array(texts))]
    assert all(b"".join(chunks) == t == lower(want).encode() for want, (t, chunks) in zip(texts, found, strict=True))
    first, changed = found[2][1], found[3][1]
    assert len(first) > 30 and len(set(first) & set(changed)) >= len(first) - 2
    alone, bounds = next(iter(exact_duplicates._chunked(pa.array([text]))))
    assert first == [alone[a:b] for a, b in bounds] and max(map(len, first)) <= exact_duplicates.MAX_CHUNK
    assert max(map(len, found[4][1])) <= exact_duplicates.MAX_CHUNK


@pytest.mark.parametrize("identifier_bytes", [16, 1])  # one byte: different chunks share identifiers until they get wider
def test_exact_duplicates_match_a_plain_grouping(spark, identifier_bytes):
    rng = np.random.default_rng(2)
    long = " ".join(rng.choice(["alpha", "beta", "gamma", "delta"], 20_000))
    texts = [None, "", "A b", "a B", "a  b", "É", "é", long, long.upper(), long + " ", long[1:], *(f"text {i % 150}" for i in range(300))]
    rows = [(i * 5 % 997, t, 0) for i, t in enumerate(texts)] + [(7 * 5, long, 0), (None, "a b", 0), (None, "only here", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, recipe int").repartition(3)  # one name that the operator uses itself
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    want = []
    for doc_id, text, _ in rows:
        own = groups[lower(text)]
        keep = max((d for d in own if d is not None), default=None)
        want.append((doc_id, keep, len(own), doc_id == keep, sha(lower(text))))
    found = exact_duplicates.exact_duplicate_groups(docs, identifier_bytes)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    if identifier_bytes == 16:
        kept = exact_duplicates.remove_exact_duplicates(docs)
        assert kept.columns == docs.columns
        assert sorted((r["doc_id"], r["text"]) for r in kept.where("doc_id is not null").collect()) == sorted((r[0], t[1] or "") if t[1] is not None else (r[0], None) for r, t in zip(want, rows, strict=True) if r[3] and r[0] is not None)
        assert exact_duplicates.exact_duplicate_groups(docs.limit(0)).count() == 0


def _climb(nodes):
    """The root of a list of digests, and every node's siblings level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, owners = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for k, own in enumerate(members[at : at + 3]):
                for leaf in own:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(sha("".join(run)))
            owners.append([leaf for own in members[at : at + 3] for leaf in own])
        nodes, members = above, owners
    return nodes[0], paths


def test_manifest_matches_trees_built_by_hand(spark):
    sizes = {"big": 41, None: 4, "": 1, "é": 9, "b": 3, "z": 28}
    rows, k = [], 0
    for source, n in sizes.items():
        for i in range(n):
            k += 1
            rows.append((k * 31 % 211, source, None if i % 5 == 0 else "en", None if i % 7 == 0 else i, None if i % 6 == 0 else f"t\n{i}é" * (i % 3), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, tree string").repartition(5)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r[0]: sha("".join(map(field, r[:5]))) for r in rows}
    by_source = {s: sorted(r[0] for r in rows if r[1] == s) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _climb([leaf[d] for d in by_source[s]]) for s in order}
    root, upper = _climb([trees[s][0] for s in order])
    copy = docs.where("doc_id % 10 != 3").withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    found = merkle_manifest.check_copy(docs, copy).withColumn("proof", merkle_manifest.siblings_digest(F.col("path"))).collect()
    assert len(found) == len(rows)
    paths = {d: p + upper[order.index(s)] for s in order for d, p in zip(by_source[s], trees[s][1], strict=True)}
    text = {r[0]: r[4] for r in rows}
    source = {r[0]: r[1] for r in rows}
    for row in found:
        d = row["doc_id"]
        assert (row["leaf"], row["subroot"], row["root"]) == (leaf[d], trees[source[d]][0], root)
        assert row["proof"] == sha("".join(a + b for a, b in paths[d]))
        changed = d % 2 == 0 and "\n" in (text[d] or "")
        assert row["verified"] == (not changed and d % 10 != 3)
        assert (row["folded_root"] is None) == (d % 10 == 3)


def test_manifest_of_small_and_repeated_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    one = spark.createDataFrame([(1, "a", None, 1, "x")], schema)
    row = merkle_manifest.document_manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == []
    twice = merkle_manifest.document_manifest(one.union(one)).collect()
    assert len(twice) == 2 and {r["root"] for r in twice} == {sha(row["leaf"] * 2)}
    assert merkle_manifest.document_manifest(one.limit(0)).count() == 0


def test_filter_audit_matches_running_every_order(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", " \n", "word " * 250, "w1 W2 " * 40, "A", "a$"]
    for _ in range(60):
        words = [f"w{k}" for k in rng.integers(0, rng.choice([80, 3000]), rng.choice([30, 199, 200, 320]))]
        texts.append(" ".join(words) + rng.choice(["", "&", "ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3, "É" * 50]))
    texts += texts[3:20]
    rows = [(i * 7 % 101, t, [None, "en", "de", ""][i % 4], 1) for i, t in enumerate(texts)]
    labels = [(d, int(d % 3 == 0), None if d % 5 else 1) for d, *_ in rows[::2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mask int").repartition(4)  # a column name that the operator uses itself
    found = filter_audit.audit_filters(docs, spark.createDataFrame([*labels, labels[0]], "doc_id long, quality int, toxic int")).collect()
    fails = {}
    for d, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[d] = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": any((t or "") == text and e < d for e, t, *_ in rows),
        }
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    want, total = {}, {}
    for part in {r[2] or "" for r in rows}:
        own = [r[0] for r in rows if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if fails[d][f]}
                redundant = sum(fails[d][f] for d in own if d not in left)
                alone = sum(fails[d][f] and sum(fails[d].values()) == 1 for d in own)
                left -= gone
                total[part, f] = total.get((part, f), 0) + len(gone)
                want[part, order, step] = [len(left), len(gone), redundant, alone, len(gone & good), len(gone & toxic)]
    assert len(found) == len(want) == 3 * 600
    for row in found:
        key = (row["part"], row["filter_order"], row["step"])
        assert list(row)[3:] == [*want[key], total[row["part"], row["filter_order"][row["step"] - 1]]]
    assert filter_audit.audit_filters(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
