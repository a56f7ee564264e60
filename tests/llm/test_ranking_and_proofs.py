"""Quality scores, hard negatives and manifests against brute force; all rows are made up."""

import hashlib
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolake.llm import hard_negatives, manifest, quality

# ---------------------------------------------------------------- quality


def test_summed_factors_equal_all_pairs():
    rng = np.random.default_rng(2)
    inputs = quality.BUCKETS + quality.STATISTICS
    model = quality.FactorisationMachine(
        0.3, rng.normal(size=inputs), rng.normal(size=(inputs, 3)), rng.normal(size=quality.STATISTICS), np.ones(quality.STATISTICS)
    )
    features = quality.read_features(pa.array(["a b c a", "", None, "One TWO!"]), pa.array([7, None, 0, 3]))
    x, dense = model.inputs(features)
    for i, got in enumerate(model.logits(features)[0]):
        value = np.zeros(inputs)
        value[features.buckets[features.first[i] : features.first[i + 1]]] = x[i]
        value[quality.BUCKETS :] = dense[i]
        used = np.flatnonzero(value)
        pairs = sum(model.factors[a] @ model.factors[b] * value[a] * value[b] for a, b in itertools.combinations(used, 2))
        assert got == pytest.approx(0.3 + model.weights @ value + pairs)


def test_quality_of_documents_not_learnt_from(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 7)))

    def text(kind):
        words = [word() for _ in range(rng.randrange(8, 60))]
        return " ".join(words if kind == 1 else [w + "#$" for w in words] if kind == 0 else [w.upper() for w in words])

    rows = [(i, text(i % 3), 5 if i % 7 else None, "x") for i in range(900)]
    docs = spark.createDataFrame(rows + [(None, None, None, "x"), (900, "", 0, "x")], "doc_id long, text string, n_chars int, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 1)) for i in range(600)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = {r["doc_id"]: r["score"] for r in quality.score(docs, model).collect()}
    assert len(got) == 902 and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == (i % 3 == 1) for i in range(600, 900)]
    assert sum(right) >= 0.97 * len(right)
    alone = quality.train(docs, labels.where("quality = 1"))
    assert quality.score(docs.limit(0), alone).count() == 0
    assert min(r["score"] for r in quality.score(docs, alone).collect()) > 0.99


# ---------------------------------------------------------------- hard negatives


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)  # several blocks on either side
    rng = random.Random(4)
    rows = [(i, rng.randrange(3), [round(rng.uniform(-0.2, 1), 1) for _ in range(3)]) for i in range(150)]
    rows += [(150 + i, 0, [0.5, 0.5, 0.5]) for i in range(30)]  # ties
    rows += [(180 + i, 1, [0.4, 0.4, 0.4]) for i in range(30)]
    rows += [(210, None, [1.0] * 3), (211, 1, None), (212, 1, [1.0, None, 1.0]), (213, 2, [math.nan] * 3), (214, 2, [math.inf, 0.0, 0.0]),
             (220, 7, [1.0, 1.0, 1.0]), (230, 1, [-1.0, -1.0, -1.0]), (240, 2, [1e12, 0.0, 0.0]), (None, 1, [1.0] * 3)]
    items = spark.createDataFrame([(*r, "x") for r in rows + rows[:5]], "vec_id long, label int, embedding array<double>, score string")
    got = hard_negatives.hard_negatives(spark, items, F.col("vec_id") % 10 == 0).collect()

    usable = [(i, label, [math.floor(256 * c) for c in v]) for i, label, v in rows
              if None not in (i, label, v) and all(c is not None and math.isfinite(c) for c in v)]
    want = []
    for anchor, own, v in usable:
        if anchor % 10:
            continue
        order = sorted((-sum(a * b for a, b in zip(v, w)), i, label) for i, label, w in usable if i != anchor)
        for p, positive, _ in [o for o in order if o[2] == own][:5]:
            inside = [o for o in order if o[2] != own and 30 * -p <= 100 * -o[0] <= 90 * -p][:10]
            want += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(inside, 1)]
    assert len(want) > 300 and sorted(map(tuple, got)) == sorted(want)


def test_no_usable_items(spark):
    items = spark.createDataFrame([(0, 1, None)], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(spark, items, F.lit(True)).count() == 0


# ---------------------------------------------------------------- manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """Root, and per leaf its siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, own in zip(paths, at):
            run = own // 8 * 8
            path.append((nodes[run:own], nodes[own + 1 : run + 8]))
        at = [own // 8 for own in at]
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def test_every_node_has_its_own_place():
    for levels in range(1, 6):
        places = np.concatenate([manifest.address(levels, d, np.arange(8**d)) for d in range(levels)])
        assert sorted(places.tolist()) == list(range(manifest.tree_size(levels)))


def test_proofs_equal_a_plain_tree(spark):
    rng = random.Random(6)
    langs = [None, "", "é", "z"] + [f"l{i}" for i in range(8)]
    rows = [(i, rng.choice([None, "s"]), "en" if i < 4200 else rng.choice(langs), rng.choice([None, 3]), rng.choice([None, "", "Ab", "äÖ c", f"t{i}"]))
            for i in range(4400)]
    rows += [(None, None, "z", None, None), (7, "s", "z", 1, "x"), (7, "s", "z", 1, "x")]
    docs = spark.createDataFrame([(*r, "r") for r in rows], "doc_id long, source string, lang string, n_chars int, text string, root string")
    docs = docs.withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = manifest.audit_documents(docs, "received").collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: sha(*map(field, r))
    by_lang = {}
    for r in rows:
        by_lang.setdefault(r[2], []).append(r)
    order = sorted(by_lang, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in order:
        by_lang[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[lang] = plain_tree([leaf(r) for r in by_lang[lang]])
    root, above = plain_tree([trees[lang][0] for lang in order])
    want = []
    for lang, outer in zip(order, above):
        for r, path in zip(by_lang[lang], trees[lang][1]):
            lower = r[0] is not None and r[0] % 3 == 0 and r[4] is not None
            folded = leaf((*r[:4], r[4].lower() if lower else r[4]))
            for left, right in path + outer:
                folded = sha(*left, folded, *right)
            proof = sha(*[d for left, right in path + outer for d in left + right])
            want.append((r[0], leaf(r), trees[lang][0], root, proof, folded, folded == root))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert 0 < sum(not w[-1] for w in want) < len(want) / 2


def test_manifest_of_one_document_and_of_none(spark):
    docs = spark.createDataFrame([(1, "s", None, 2, "hi")], "doc_id long, source string, lang string, n_chars int, text string")
    (row,) = manifest.audit_documents(docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["proof_sha256"] == sha("") and row["verified"]
    assert manifest.audit_documents(docs.limit(0)).count() == 0
