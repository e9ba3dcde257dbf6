"""Infilling examples, hard negatives and languages."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.llm import infill, languages, negatives, recurrent
from lapsewise.session import materialize


@pytest.mark.parametrize("kind, offsets", [
    (infill.ArrayContainer, np.arange(5, 60_000, 97)),
    (infill.BitmapContainer, np.arange(1, 60_000, 3)),
    (infill.RunContainer, np.concatenate([np.arange(9, 4000), np.arange(5000, 5001), np.arange(7000, 20_000)]))])
def test_containers_select_by_rank(kind, offsets):
    made = infill.container(offsets.astype(np.uint16))
    assert isinstance(made, kind)
    ranks = range(0, len(offsets), 7)
    assert [made.select(r) for r in ranks] == [offsets[r] for r in ranks]


def test_boundary_set_over_many_containers():
    r = np.random.default_rng(5)
    offsets = np.unique(np.concatenate([
        r.integers(1, 1 << 16, 500), r.integers(1 << 17, 3 << 16, 30_000),  # none in the second part
        np.arange(4 << 16, (4 << 16) + 40_000), [(9 << 16) - 1, 9 << 16]]))
    made = infill.BoundarySet(offsets)
    assert len({type(c) for c in made.containers}) == 3 and len(made) == len(offsets)
    ranks = [0, len(offsets) - 1, *r.integers(0, len(offsets), 2000)]
    assert [made.select(int(k)) for k in ranks] == [offsets[k] for k in ranks]


def _expected_example(doc_id, text, percent, spm):
    """The example of a text, from the list of its lines."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text or ""
    p, m, s = ("".join(lines[i:j]) for i, j in ((0, a), (a, b), (b, len(lines))))
    form = "spm" if h[3] % 100 < spm else "psm"
    return (len(lines), form, len(p), len(m),
            f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}")


@pytest.mark.parametrize("percent, spm", [(100, 50), (60, 0)])
def test_infilling_examples_equal_those_cut_from_lines(spark, percent, spm):
    texts = [None, "", "\n", "one line", "a\nb\n\n\nc", "ends <\n<P\n>", "holds <M> already\n", "😀 é\nü\r\n\x0b x\n" * 40,
             "\n" * 70_000, "some longer line\n" * 9000 + "last"]
    rows = [(i, texts[i % len(texts)], "own") for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, form string")
    made = infill.fill_in_middle(docs, percent, spm).withColumn("back", infill.restore("output", "form")).collect()
    assert len(made) == 63
    for r in made:
        got = tuple(r[c] for c in infill.RESULT)
        assert got == _expected_example(r["doc_id"], r["text"], percent, spm)
        assert r["back"] == (r["text"] or "")
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
    unnamed = infill.fill_in_middle(spark.createDataFrame([(None, "a\nb"), (None, "a\nb")], "doc_id long, text string"))
    assert unnamed.select("output").distinct().count() == 1


def test_segment_bounds_hold():
    r = np.random.default_rng(2)
    q, x = r.integers(-90, 90, (6, 37)), r.integers(-90, 90, (300, 37)) + r.integers(-50, 50, (300, 1))
    x[5] = q[0]
    of_q, of_x = (negatives.VectorBlock(range(len(v)), [0] * len(v), v.ravel(), negatives.summarise(v), 37)
                  for v in (q, x))
    widths = []
    for level in range(len(negatives.LEVELS)):
        for k in range(len(q)):
            low, high = of_q.bounds(level, k, of_x, slice(None))
            assert (low <= x @ q[k]).all() and (x @ q[k] <= high).all()
        widths.append((high - low).mean())
    assert widths == sorted(widths, reverse=True)


def _expected_negatives(ids, labels, whole, anchors):
    rows = []
    for a in anchors:
        scores = {i: int(whole[a] @ whole[j]) for j, i in enumerate(ids)}
        best = lambda keep: sorted((i for j, i in enumerate(ids) if keep(j, i)), key=lambda i: (-scores[i], i))
        for p in best(lambda j, i: labels[j] == labels[a] and i != ids[a])[:5]:
            hard = best(lambda j, i: labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p])
            rows += [(ids[a], p, k + 1, n, scores[p], scores[n]) for k, n in enumerate(hard[:10])]
    return sorted(rows)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(negatives, "QUERY_BLOCK", 4)
    r = np.random.default_rng(4)
    labels = r.integers(0, 3, 400)
    x = (r.normal(0, 0.1, (400, 12)) + r.normal(0, 0.1, (3, 12))[labels] + 0.05).astype(np.float32)
    x[40:90] = x[100]  # equal scores
    x[200] = 0  # all its scores are zero, and so within the range
    rows = [(int(i), [float(c) for c in v], int(k)) for i, v, k in zip(range(400), x, labels)]
    odd = [(1000, None, 1), (1100, [0.1] * 12, None), (1200, [None] * 12, 1), (1300, [float("nan")] * 12, 1),
           (1400, [float("-inf")] * 12, 1), (None, [0.1] * 12, 1), (1500, [0.5] * 3, 1), (1600, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    whole = np.floor(256 * x.astype(float)).astype(int)
    assert sorted(map(tuple, found.collect())) == _expected_negatives(
        list(range(400)), labels, whole, range(0, 400, 20))
    assert negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    one_label = negatives.mine_hard_negatives(table.where("label = 1"), F.lit(True))
    assert one_label.count() == 0


def test_anchors_copied_for_the_search_are_not_broadcast(spark):
    rows = [(k, [float(k), 1.0], k % 2) for k in range(1, 21)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = negatives.mine_hard_negatives(table, F.col("vec_id") == 20)
    assert found.count()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_anchors_and_their_positives_are_joined_by_a_shuffle(spark, monkeypatch):
    plans = []

    def watched(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, *args)

    monkeypatch.setattr(negatives, "materialize", watched)
    rows = [(k, [float(k), 1.0], k % 2) for k in range(1, 21)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert negatives.mine_hard_negatives(table, F.col("vec_id") == 20).count()
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_gradients_of_the_byte_network():
    r = np.random.default_rng(0)
    w = recurrent._new_weights(3, r)
    ids, target = r.integers(0, 5, (recurrent.WINDOW, 4)), r.integers(0, 3, 4)
    _, g = recurrent.gradients(w, ids, target)
    for name, m in w.items():
        at = np.unravel_index(np.abs(g[name]).argmax(), m.shape)
        losses = []
        for step in (0.01, -0.01):
            moved = {n: v.copy() for n, v in w.items()}
            moved[name][at] += step
            losses.append(recurrent.gradients(moved, ids, target)[0])
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(g[name][at], rel=0.05, abs=1e-4)


def test_pooled_probabilities_do_not_depend_on_the_batch():
    w = recurrent._new_weights(4, np.random.default_rng(1))
    texts = [b"a", b"some words " * 9, bytes(range(256)) * 1200, b"x" * recurrent.WINDOW]
    together = recurrent.pooled(w, texts)
    assert np.allclose(together.sum(1), 1, atol=1e-4)
    assert np.allclose(together, np.concatenate([recurrent.pooled(w, [t]) for t in texts]), atol=1e-5)


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = [(-1, None, "en"), (-2, "", None), (-3, "12 + 3 = 15 !", "en"), (None, "the and of the", None)]
    docs = docs.select("doc_id", "text", "lang").unionByName(
        spark.createDataFrame(odd, "doc_id long, text string, lang string")).withColumn("score", F.lit("own"))
    model = languages.learn_languages(docs.where(~languages.held_out()), per_language=150)
    assert model.languages == ["de", "en", "es", "fr"]
    found = languages.predict_languages(docs, model)
    assert sorted(found.columns) == ["doc_id", "lang", "lang_pred", "score", "text"]
    rows = found.withColumn("held", languages.held_out()).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (-1, -2, -3)} == {"und"}
    held = [r for r in rows if r["held"] and r["lang"] and r["doc_id"] >= 0]
    assert len(held) > 200 and np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.98


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    model = languages.learn_languages(docs)
    assert [tuple(r) for r in languages.predict_languages(docs, model).select("lang_pred", "score").collect()] == [("und", 0.0)]
    one = languages.learn_languages(docs.withColumn("lang", F.lit("xx")))
    assert languages.predict_languages(docs, one).first()["lang_pred"] == "xx"
    assert languages.predict_languages(docs.limit(0), one).count() == 0
